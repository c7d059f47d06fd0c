-- Queries that spilled to disk while observed.
WITH p AS (SELECT cluster, query, snapshot_ts, count(*) FILTER (WHERE is_diskbased = 't') AS sp,
                  sum(workmem) AS wm, min(userid) AS u
           FROM (SELECT DISTINCT * FROM query_steps) GROUP BY ALL),
q AS (SELECT cluster, query, count(*) FILTER (WHERE sp > 0) AS spill_polls, max(sp) AS max_spill_steps,
             max(wm) / 1e9 AS max_workmem_gb, min(snapshot_ts) FILTER (WHERE sp > 0) AS first_spill, min(u) AS userid
      FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE sp > 0) > 0),
u AS (SELECT c.cluster, c.oid AS userid, c.name AS username FROM catalog c
      JOIN (SELECT cluster, max(snapshot_ts) AS ts FROM catalog WHERE kind = 'user' GROUP BY cluster) l
        ON l.cluster = c.cluster AND l.ts = c.snapshot_ts WHERE c.kind = 'user')
SELECT q.cluster, q.query, u.username, q.spill_polls, q.max_spill_steps, q.max_workmem_gb, q.first_spill
FROM q LEFT JOIN u ON u.cluster = q.cluster AND u.userid = q.userid
