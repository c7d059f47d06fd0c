-- Every node and metric each poll's cluster should report, given its node count.
WITH hm(metric, unit) AS (VALUES ('CPUUtilization', 'Percent'), ('NetworkReceiveThroughput', 'Bytes/Second'), ('NetworkTransmitThroughput', 'Bytes/Second'), ('PercentageDiskSpaceUsed', 'Percent'), ('ReadIOPS', 'Count/Second'), ('ReadLatency', 'Seconds'), ('ReadThroughput', 'Bytes/Second'), ('WriteIOPS', 'Count/Second'), ('WriteLatency', 'Seconds'), ('WriteThroughput', 'Bytes/Second')),
p AS (SELECT DISTINCT cluster, snapshot_ts, num_nodes FROM polls),
n AS (SELECT cluster, snapshot_ts, unnest(list_append(
        list_transform(range(0, num_nodes - 1), lambda i: 'Compute-' || i), 'Leader')) AS node FROM p)
SELECT n.cluster, n.snapshot_ts, n.node, hm.metric, hm.unit FROM n CROSS JOIN hm
