-- Running and queued counts per poll next to the mean CPU read for the poll.
WITH g AS (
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
),
p AS (SELECT DISTINCT * FROM polls),
w AS (SELECT cluster, snapshot_ts,
             count(*) FILTER (WHERE trim(state) = 'Running') AS r,
             count(*) FILTER (WHERE trim(state) = 'QueuedWaiting') AS q
      FROM (SELECT DISTINCT * FROM wlm_states) GROUP BY ALL),
c AS (SELECT cluster, snapshot_ts, avg(value) AS mean_cpu, count(*) AS n
      FROM g WHERE metric = 'CPUUtilization' GROUP BY ALL)
SELECT p.cluster, p.snapshot_ts,
  CASE WHEN NOT coalesce(list_contains(p.failed_statements, 'wlm_states'), false) THEN coalesce(w.r, 0) END AS running,
  CASE WHEN NOT coalesce(list_contains(p.failed_statements, 'wlm_states'), false) THEN coalesce(w.q, 0) END AS queued,
  c.mean_cpu, coalesce(c.n, 0) AS nodes_reporting
FROM p LEFT JOIN w USING (cluster, snapshot_ts) LEFT JOIN c USING (cluster, snapshot_ts)
