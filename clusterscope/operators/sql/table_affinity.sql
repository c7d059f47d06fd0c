-- Pairs of tables scanned by the same queries.
WITH s AS (SELECT DISTINCT cluster, query, rtrim(perm_table_name) AS t FROM scan_log WHERE rtrim(perm_table_name) <> 'Internal Worktable'),
n AS (SELECT cluster, count(DISTINCT query) AS n FROM s GROUP BY ALL),
e AS (SELECT cluster, t, count(*) AS q FROM s GROUP BY ALL),
p AS (SELECT a.cluster, a.t AS table_a, b.t AS table_b, count(*) AS queries_both
      FROM s a JOIN s b ON a.cluster = b.cluster AND a.query = b.query AND a.t < b.t GROUP BY ALL)
SELECT p.*, a.q AS queries_a, b.q AS queries_b, queries_both * n / (a.q * b.q)::DOUBLE AS lift
FROM p JOIN n USING (cluster) JOIN e a ON a.cluster = p.cluster AND a.t = table_a JOIN e b ON b.cluster = p.cluster AND b.t = table_b
