-- Megabytes per table at its first and last storage snapshot and mean growth per day.
WITH m AS (SELECT cluster, snapshot_ts, tbl, count(*) AS mb
           FROM (SELECT DISTINCT * FROM block_list) GROUP BY ALL)
SELECT cluster, tbl, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
       count(*) AS snapshots, arg_min(mb, snapshot_ts) AS mb_first, arg_max(mb, snapshot_ts) AS mb_last,
       CASE WHEN max(snapshot_ts) > min(snapshot_ts) THEN
         (arg_max(mb, snapshot_ts) - arg_min(mb, snapshot_ts))
         / ((epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) / 86400000000.0) END AS mb_per_day
FROM m GROUP BY cluster, tbl
