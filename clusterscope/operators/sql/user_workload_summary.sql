-- Queries, rows and tables per cluster, user and day from the scan log.
WITH s AS (SELECT DISTINCT * FROM scan_log),
u AS (SELECT c.cluster, c.oid AS userid, c.name AS username FROM catalog c
      JOIN (SELECT cluster, max(snapshot_ts) AS ts FROM catalog WHERE kind = 'user' GROUP BY cluster) l
        ON l.cluster = c.cluster AND l.ts = c.snapshot_ts WHERE c.kind = 'user'),
d AS (SELECT cluster, userid, CAST(starttime AS DATE) AS day, count(DISTINCT query) AS queries,
             count(*) AS scan_rows, CAST(sum("rows") AS BIGINT) AS rows_scanned,
             count(DISTINCT rtrim(perm_table_name)) AS tables,
             count(*) FILTER (WHERE is_rrscan = 't') / count(*) AS rr_share
      FROM s GROUP BY ALL)
SELECT d.cluster, d.userid, u.username, d.day, d.queries, d.scan_rows, d.rows_scanned, d.tables, d.rr_share
FROM d LEFT JOIN u ON u.cluster = d.cluster AND u.userid = d.userid
