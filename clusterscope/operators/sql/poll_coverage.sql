-- Polls, runs, failures and gaps per cluster and day.
WITH d AS (SELECT cluster, snapshot_ts, count(*) AS copies, any_value(tick) AS tick,
                  any_value(failed_statements) AS f FROM polls GROUP BY ALL),
g AS (SELECT *, CAST(snapshot_ts AS DATE) AS day,
             (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER (PARTITION BY cluster, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts))) / 1e6 AS gap
      FROM d)
SELECT cluster, day, count(*) AS polls, count(*) FILTER (WHERE tick = 0) AS runs,
       count(*) FILTER (WHERE len(f) > 0) AS failed_polls, CAST(coalesce(sum(len(f)), 0) AS BIGINT) AS failed_reads,
       count(*) FILTER (WHERE copies > 1) AS redelivered, max(gap) AS max_gap_s,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
FROM g GROUP BY cluster, day
