-- Spread of CPU load over compute nodes per cluster and minute.
WITH ma AS (
WITH hm(metric, unit) AS (VALUES ('CPUUtilization', 'Percent'), ('NetworkReceiveThroughput', 'Bytes/Second'), ('NetworkTransmitThroughput', 'Bytes/Second'), ('PercentageDiskSpaceUsed', 'Percent'), ('ReadIOPS', 'Count/Second'), ('ReadLatency', 'Seconds'), ('ReadThroughput', 'Bytes/Second'), ('WriteIOPS', 'Count/Second'), ('WriteLatency', 'Seconds'), ('WriteThroughput', 'Bytes/Second')),
m AS (SELECT cluster, max(num_nodes) AS mx FROM polls GROUP BY cluster),
s AS (SELECT DISTINCT * FROM hw_samples)
SELECT s.cluster, s.node, s.metric, s.unit, date_trunc('minute', s.ts) AS window_start,
       count(s.value) AS samples, avg(s.value) AS value
FROM s JOIN hm ON hm.metric = s.metric AND hm.unit = s.unit
LEFT JOIN m ON m.cluster = s.cluster
WHERE s.value IS NOT NULL
  AND (s.node = 'Leader' OR (regexp_full_match(s.node, 'Compute-(0|[1-9][0-9]{0,8})')
                             AND TRY_CAST(substr(s.node, 9) AS BIGINT) < m.mx - 1))
GROUP BY ALL
)
SELECT cluster, window_start, count(*) AS nodes, max(value) AS max_cpu, min(value) AS min_cpu,
       max(value) - min(value) AS spread, arg_min(node, (-value, node)) AS hottest_node
FROM ma WHERE metric = 'CPUUtilization' AND starts_with(node, 'Compute-')
GROUP BY cluster, window_start HAVING count(*) >= 2
