-- Minute means far from their series' trailing-hour baseline.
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
),
b AS (SELECT a.cluster, a.node, a.metric, a.window_start, a.value,
             avg(h.value) AS baseline_mean, stddev_pop(h.value) AS baseline_sd,
             count(h.value) AS baseline_windows
      FROM ma a JOIN ma h ON h.cluster = a.cluster AND h.node = a.node AND h.metric = a.metric
       AND h.window_start >= a.window_start - INTERVAL 60 MINUTE AND h.window_start < a.window_start
      GROUP BY ALL)
SELECT *, (value - baseline_mean) / baseline_sd AS score FROM b
WHERE baseline_windows >= 30 AND baseline_sd > 0 AND abs(value - baseline_mean) > 4 * baseline_sd
