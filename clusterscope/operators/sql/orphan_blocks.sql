-- Blocks of table ids that the same snapshot's table storage does not list.
SELECT b.cluster, b.snapshot_ts, b.tbl, count(*) AS blocks
FROM (SELECT DISTINCT * FROM block_list) b
WHERE NOT EXISTS (SELECT 1 FROM tbl_perm t WHERE t.cluster = b.cluster
                  AND t.snapshot_ts = b.snapshot_ts AND t.id = b.tbl)
GROUP BY ALL
