-- Per poll and expected series, the mean of the minute four to three minutes before it.
WITH hm(metric, unit) AS (VALUES ('CPUUtilization', 'Percent'), ('NetworkReceiveThroughput', 'Bytes/Second'), ('NetworkTransmitThroughput', 'Bytes/Second'), ('PercentageDiskSpaceUsed', 'Percent'), ('ReadIOPS', 'Count/Second'), ('ReadLatency', 'Seconds'), ('ReadThroughput', 'Bytes/Second'), ('WriteIOPS', 'Count/Second'), ('WriteLatency', 'Seconds'), ('WriteThroughput', 'Bytes/Second')),
p AS (SELECT DISTINCT cluster, snapshot_ts, num_nodes FROM polls),
s AS (SELECT DISTINCT * FROM hw_samples)
SELECT p.cluster, p.snapshot_ts, s.node, s.metric,
       'redshift.' || s.metric || '.' || s.node || '.' || p.cluster AS name, avg(s.value) AS value
FROM p JOIN s ON s.cluster = p.cluster
  AND s.ts >= date_trunc('minute', p.snapshot_ts) - INTERVAL 4 MINUTE
  AND s.ts < date_trunc('minute', p.snapshot_ts) - INTERVAL 3 MINUTE
JOIN hm ON hm.metric = s.metric AND hm.unit = s.unit
WHERE s.value IS NOT NULL
  AND (s.node = 'Leader' OR (regexp_full_match(s.node, 'Compute-(0|[1-9][0-9]{0,8})')
                             AND TRY_CAST(substr(s.node, 9) AS BIGINT) < p.num_nodes - 1))
GROUP BY ALL
