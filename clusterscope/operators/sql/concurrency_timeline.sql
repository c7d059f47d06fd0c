-- Queries with scan activity per cluster and minute.
WITH q AS (
SELECT cluster, query, count(*) AS scan_rows, CAST(sum("rows") AS BIGINT) AS rows_scanned,
       count(DISTINCT rtrim(perm_table_name)) AS tables, min(starttime) AS first_start,
       max(endtime) FILTER (WHERE endtime > TIMESTAMP '2001-01-01') AS last_end,
       bool_or(endtime <= TIMESTAMP '2001-01-01') AS unfinished,
       count(*) FILTER (WHERE is_rrscan = 't') / count(*) AS rr_share
FROM (SELECT DISTINCT * FROM scan_log) GROUP BY cluster, query
),
m AS (SELECT cluster, unnest(generate_series(date_trunc('minute', first_start),
             date_trunc('minute', coalesce(last_end, first_start)), INTERVAL 1 MINUTE)) AS minute
      FROM q WHERE date_trunc('minute', coalesce(last_end, first_start)) >= date_trunc('minute', first_start))
SELECT cluster, minute, count(*) AS active_queries FROM m GROUP BY ALL
