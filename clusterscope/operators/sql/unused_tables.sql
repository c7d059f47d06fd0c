-- Tables of each cluster's latest statistics snapshot not scanned in the 30 days before it.
WITH latest AS (SELECT cluster, max(snapshot_ts) AS now FROM tbl_info GROUP BY cluster),
cur AS (SELECT DISTINCT t.* FROM tbl_info t JOIN latest l ON l.cluster = t.cluster AND t.snapshot_ts = l.now),
last AS (SELECT s.cluster, rtrim(s.perm_table_name) AS name, max(s.starttime) AS last_scan
         FROM scan_log s JOIN latest l ON l.cluster = s.cluster AND s.starttime <= l.now
         GROUP BY ALL)
SELECT cur.cluster, cur."schema", cur."table", cur.table_id, cur.size, last.last_scan
FROM cur JOIN latest l ON l.cluster = cur.cluster
LEFT JOIN last ON last.cluster = cur.cluster AND last.name = rtrim(cur."table")
WHERE last.last_scan IS NULL OR last.last_scan <= l.now - INTERVAL 30 DAY
