-- Samples no expected series accepts, counted by the first reason that applies.
WITH hm(metric, unit) AS (VALUES ('CPUUtilization', 'Percent'), ('NetworkReceiveThroughput', 'Bytes/Second'), ('NetworkTransmitThroughput', 'Bytes/Second'), ('PercentageDiskSpaceUsed', 'Percent'), ('ReadIOPS', 'Count/Second'), ('ReadLatency', 'Seconds'), ('ReadThroughput', 'Bytes/Second'), ('WriteIOPS', 'Count/Second'), ('WriteLatency', 'Seconds'), ('WriteThroughput', 'Bytes/Second')),
m AS (SELECT cluster, max(num_nodes) AS mx FROM polls GROUP BY cluster),
s AS (SELECT DISTINCT * FROM hw_samples),
r AS (SELECT s.*, CASE
        WHEN s.metric NOT IN (SELECT metric FROM hm) THEN 'unknown_metric'
        WHEN s.unit <> (SELECT unit FROM hm WHERE hm.metric = s.metric) THEN 'wrong_unit'
        WHEN NOT (s.node = 'Leader' OR coalesce(regexp_full_match(s.node, 'Compute-(0|[1-9][0-9]{0,8})')
                  AND CAST(CASE WHEN regexp_full_match(s.node, 'Compute-(0|[1-9][0-9]{0,8})') THEN substr(s.node, 9) END AS BIGINT) < m.mx - 1, false)) THEN 'unknown_node'
        WHEN s.value IS NULL THEN 'null_value' END AS reason
      FROM s LEFT JOIN m ON m.cluster = s.cluster)
SELECT cluster, reason, metric, unit, node, count(*) AS "rows", min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE reason IS NOT NULL GROUP BY ALL
