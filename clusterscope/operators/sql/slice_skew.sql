-- Time lost to the slowest slice, and evenness of rows, of the scans of each table.
WITH r AS (SELECT DISTINCT * FROM scan_log),
s AS (SELECT cluster, query, segment, step, tbl, slice, sum(epoch_us(endtime) - epoch_us(starttime)) AS t, sum(rows) AS v,
        min(rtrim(perm_table_name)) AS name
      FROM r WHERE endtime > TIMESTAMP '2001-01-01' AND endtime >= starttime AND rtrim(perm_table_name) <> 'Internal Worktable' GROUP BY ALL),
q AS (SELECT cluster, tbl, min(name) AS name, max(t) AS t, avg(t) AS mean_t, max(v) AS v, avg(v) AS mean_v
      FROM s GROUP BY cluster, query, segment, step, tbl HAVING count(*) > 1)
SELECT cluster, tbl, min(name) AS tablename, count(*) AS scans, sum(t) / 1e6 AS scan_s, (sum(t) - sum(mean_t)) / 1e6 AS lost_s,
       sum(v) / nullif(sum(mean_v), 0) AS row_skew
FROM q GROUP BY cluster, tbl
