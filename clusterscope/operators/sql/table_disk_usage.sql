-- Disk megabytes per storage snapshot and table id.
SELECT cluster, snapshot_ts, tbl, count(*) AS mbytes FROM (SELECT DISTINCT * FROM block_list) GROUP BY ALL
