-- Plan operator frequency per cluster and day.
WITH e AS (SELECT DISTINCT * FROM explain_log),
o AS (SELECT cluster, query, CAST(logged_ts AS DATE) AS day,
             regexp_replace(plannode, '^ *(?:-> *)?', '') AS s FROM e)
SELECT cluster, day,
       rtrim(CASE WHEN strpos(s, '  (') > 0 THEN substr(s, 1, strpos(s, '  (') - 1) ELSE s END) AS operator,
       count(*) AS nodes, count(DISTINCT query) AS queries
FROM o GROUP BY ALL
