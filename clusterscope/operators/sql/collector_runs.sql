-- The collector's runs per cluster, from tick-0 polls to the next.
WITH p AS (SELECT DISTINCT cluster, snapshot_ts, tick FROM polls),
r AS (SELECT *, sum(CASE WHEN tick = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY cluster ORDER BY snapshot_ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM p)
SELECT cluster, min(snapshot_ts) AS run_start, max(snapshot_ts) AS run_end, count(*) AS polls,
       max(tick) AS last_tick, count(*) < 60 AS early_stop, max(tick) + 1 - count(*) AS ticks_missing
FROM r WHERE run > 0 GROUP BY cluster, run
