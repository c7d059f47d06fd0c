-- Log activity of user ids no user export knows.
WITH k AS (SELECT DISTINCT cluster, oid FROM catalog WHERE kind = 'user'),
ev AS (SELECT cluster, userid, query, starttime AS ts, 1 AS sc FROM (SELECT DISTINCT * FROM scan_log)
       UNION ALL SELECT cluster, userid, query, logged_ts, 0 FROM explain_log)
SELECT cluster, userid, count(DISTINCT query) AS queries, CAST(sum(sc) AS BIGINT) AS scan_rows,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM ev WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.cluster = ev.cluster AND k.oid = ev.userid)
GROUP BY ALL
