-- Schema disk use per storage snapshot as gauges and tagged datapoints.
WITH u AS (
WITH t AS (SELECT DISTINCT cluster, snapshot_ts, db_id, id, name FROM tbl_perm),
b AS (SELECT cluster, snapshot_ts, tbl, count(*) AS mbytes
      FROM (SELECT DISTINCT * FROM block_list) GROUP BY ALL),
c AS (SELECT DISTINCT * FROM catalog)
SELECT t.cluster, t.snapshot_ts, trim(ns.name) AS "schema", CAST(sum(b.mbytes) AS BIGINT) AS mbytes
FROM t
JOIN c r ON r.cluster = t.cluster AND r.snapshot_ts = t.snapshot_ts AND r.kind = 'relation' AND r.oid = t.id
JOIN c ns ON ns.cluster = t.cluster AND ns.snapshot_ts = t.snapshot_ts AND ns.kind = 'namespace' AND ns.oid = r.parent_oid
JOIN b ON b.cluster = t.cluster AND b.snapshot_ts = t.snapshot_ts AND b.tbl = t.id
WHERE EXISTS (SELECT 1 FROM c d WHERE d.cluster = t.cluster AND d.snapshot_ts = t.snapshot_ts
              AND d.kind = 'database' AND d.oid = t.db_id)
GROUP BY ALL
),
s AS (SELECT DISTINCT cluster, snapshot_ts FROM tbl_perm),
cap AS (SELECT DISTINCT cluster, snapshot_ts, total_disk_space_mb FROM polls),
rows AS (SELECT u.cluster, u.snapshot_ts, u."schema", u.mbytes, u.mbytes * 100.0 / cap.total_disk_space_mb AS pct, false AS dflt
         FROM u LEFT JOIN cap USING (cluster, snapshot_ts)
         UNION ALL
         SELECT s.cluster, s.snapshot_ts, 'default', 0, 0.0, true FROM s
         WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.cluster = s.cluster AND u.snapshot_ts = s.snapshot_ts))
SELECT cluster, snapshot_ts, "schema", mbytes, pct,
       'redshift.DiskSchemaUsage.' || "schema" || '.' || cluster AS name,
       CAST(floor(epoch(snapshot_ts)) AS BIGINT) AS epoch,
       CASE WHEN dflt THEN MAP {'ClusterIdentifier': cluster}
            ELSE MAP {'ClusterIdentifier': cluster, 'schema': "schema"} END AS tags
FROM rows
