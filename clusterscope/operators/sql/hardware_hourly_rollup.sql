-- Hourly mean, minimum and maximum of each known metric per cluster over all nodes.
WITH hm(metric, unit) AS (VALUES ('CPUUtilization', 'Percent'), ('NetworkReceiveThroughput', 'Bytes/Second'), ('NetworkTransmitThroughput', 'Bytes/Second'), ('PercentageDiskSpaceUsed', 'Percent'), ('ReadIOPS', 'Count/Second'), ('ReadLatency', 'Seconds'), ('ReadThroughput', 'Bytes/Second'), ('WriteIOPS', 'Count/Second'), ('WriteLatency', 'Seconds'), ('WriteThroughput', 'Bytes/Second')),
s AS (SELECT DISTINCT * FROM hw_samples)
SELECT s.cluster, s.metric, date_trunc('hour', s.ts) AS hour, count(*) AS samples,
       count(DISTINCT s.node) AS nodes, avg(s.value) AS mean_value, min(s.value) AS min_value,
       max(s.value) AS max_value
FROM s JOIN hm ON hm.metric = s.metric AND hm.unit = s.unit
WHERE s.value IS NOT NULL GROUP BY ALL
