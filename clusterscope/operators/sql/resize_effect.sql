-- Query time, queue wait and CPU load for each period between changes of the node count.
WITH p AS (SELECT DISTINCT cluster, snapshot_ts, num_nodes FROM polls),
c AS (SELECT *, CAST(num_nodes IS DISTINCT FROM lag(num_nodes) OVER (PARTITION BY cluster ORDER BY snapshot_ts) AS INT) AS new FROM p),
r AS (SELECT *, sum(new) OVER (PARTITION BY cluster ORDER BY snapshot_ts) AS n FROM c),
d AS (SELECT cluster, n, min(snapshot_ts) AS started_at, min(num_nodes) AS num_nodes, count(*) AS polls FROM r GROUP BY ALL),
e AS (SELECT *, CASE WHEN n > 1 THEN started_at ELSE TIMESTAMP '0001-01-01' END AS low,
        coalesce(lead(started_at) OVER (PARTITION BY cluster ORDER BY n), TIMESTAMP '9999-01-01') AS high FROM d),
q AS (SELECT cluster, query, min(snapshot_ts) AS ts, max(exec_time) AS x, max(queue_time) AS w FROM wlm_states GROUP BY ALL),
t AS (SELECT e.cluster, e.n, count(*) AS queries, avg(x) / 1e6 AS exec_s, avg(w) / 1e6 AS wait_s
      FROM e JOIN q ON q.cluster = e.cluster AND ts >= low AND ts < high GROUP BY ALL),
s AS (SELECT DISTINCT * FROM hw_samples WHERE metric = 'CPUUtilization' AND unit = 'Percent' AND node LIKE 'Compute-%'),
u AS (SELECT e.cluster, e.n, avg(value) AS cpu FROM e JOIN s ON s.cluster = e.cluster AND ts >= low AND ts < high GROUP BY ALL)
SELECT cluster, started_at, num_nodes, polls, coalesce(queries, 0) AS queries, exec_s, wait_s, cpu
FROM e LEFT JOIN t USING (cluster, n) LEFT JOIN u USING (cluster, n)
