-- Rows the planner expected from each table scan next to the rows scanned.
WITH n AS (SELECT DISTINCT * FROM explain_log),
p AS (SELECT cluster, query, regexp_extract(plannode, 'Seq Scan on ([^ ]+) ', 1) AS tablename,
        CAST(regexp_extract(regexp_extract(plannode, 'Seq Scan on [^ ]+( .*)', 1, 's'), ' rows=([0-9]+)', 1) AS BIGINT) AS expected
      FROM n WHERE regexp_matches(plannode, 'Seq Scan on [^ ]+ (.* )?rows=[0-9]', 's')),
e AS (SELECT cluster, query, tablename, CAST(sum(expected) AS BIGINT) AS planned_rows FROM p GROUP BY ALL),
s AS (SELECT cluster, query, rtrim(perm_table_name) AS tablename, CAST(sum(rows) AS BIGINT) AS scanned_rows
      FROM (SELECT DISTINCT * FROM scan_log) GROUP BY ALL)
SELECT cluster, query, tablename, planned_rows, scanned_rows,
  CASE WHEN scanned_rows IS NOT NULL THEN greatest(planned_rows, scanned_rows, 1)
    / CAST(least(greatest(planned_rows, 1), greatest(scanned_rows, 1)) AS DOUBLE) END AS error_factor
FROM e LEFT JOIN s USING (cluster, query, tablename)
