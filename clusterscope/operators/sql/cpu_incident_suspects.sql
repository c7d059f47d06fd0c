-- Queries that scanned most rows during each stretch of high CPU load.
WITH i AS (SELECT cluster, gauge AS node, started_at, ended_at, peak FROM (
WITH p AS (SELECT DISTINCT cluster, snapshot_ts, num_nodes, failed_statements FROM polls),
k AS (SELECT cluster, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY cluster ORDER BY snapshot_ts) AS before FROM p),
m AS (SELECT cluster, node, metric, date_trunc('minute', ts) AS minute, avg(value) AS value FROM (SELECT DISTINCT * FROM hw_samples)
      WHERE metric IN ('CPUUtilization', 'PercentageDiskSpaceUsed') AND unit = 'Percent' AND value IS NOT NULL GROUP BY ALL),
v AS (SELECT p.cluster, snapshot_ts, metric AS family, node AS gauge, value FROM p JOIN m ON m.cluster = p.cluster
        AND minute = date_trunc('minute', snapshot_ts) - INTERVAL 4 MINUTE
      WHERE node = 'Leader' OR node IN (SELECT 'Compute-' || i FROM range(num_nodes - 1) t(i))
      UNION ALL
      SELECT w.cluster, w.snapshot_ts, 'WlmQueuedQueries', service_class::VARCHAR, count(*)::DOUBLE FROM (SELECT DISTINCT * FROM wlm_states) w
      JOIN p ON p.cluster = w.cluster AND p.snapshot_ts = w.snapshot_ts AND NOT coalesce(list_contains(failed_statements, 'wlm_states'), false)
      WHERE trim(state) = 'QueuedWaiting' GROUP BY ALL),
o AS (SELECT v.*, before FROM v JOIN k USING (cluster, snapshot_ts) WHERE value > CASE family WHEN 'WlmQueuedQueries' THEN 2 ELSE 90 END),
s AS (SELECT *, (lag(snapshot_ts) OVER g IS DISTINCT FROM before OR snapshot_ts > before + INTERVAL 5 MINUTE)::INT AS starts
      FROM o WINDOW g AS (PARTITION BY cluster, family, gauge ORDER BY snapshot_ts)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY cluster, family, gauge ORDER BY snapshot_ts) AS run FROM s)
SELECT cluster, family, gauge, min(snapshot_ts) AS started_at, max(snapshot_ts) AS ended_at, count(*) AS polls, max(value) AS peak,
       arg_min(snapshot_ts, (-value, snapshot_ts)) AS peak_at
FROM r GROUP BY cluster, family, gauge, run HAVING count(*) >= 2
) WHERE family = 'CPUUtilization'),
s AS (SELECT DISTINCT * FROM scan_log),
d AS (SELECT i.*, query, sum(rows) AS n, min(userid) AS userid
      FROM i JOIN s ON s.cluster = i.cluster AND starttime <= ended_at
        AND CASE WHEN endtime <= TIMESTAMP '2001-01-01' THEN starttime ELSE endtime END >= started_at - INTERVAL 5 MINUTE GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster, node, started_at ORDER BY n DESC, query) AS rank,
        n / nullif(sum(n) OVER (PARTITION BY cluster, node, started_at), 0) AS row_share FROM d),
l AS (SELECT cluster, oid AS userid, any_value(name) AS username FROM catalog WHERE kind = 'user' AND (cluster, snapshot_ts) IN (
        SELECT (cluster, max(snapshot_ts)) FROM catalog WHERE kind = 'user' GROUP BY cluster) GROUP BY ALL)
SELECT r.cluster, node, started_at, ended_at, peak, rank, query, username, n::BIGINT AS rows_scanned, row_share
FROM r LEFT JOIN l ON l.cluster = r.cluster AND l.userid = r.userid WHERE rank <= 5
