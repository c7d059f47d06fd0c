-- One daily health line per cluster.
WITH d AS (SELECT cluster, CAST(snapshot_ts AS DATE) AS day, count(DISTINCT snapshot_ts) AS polls FROM polls GROUP BY ALL),
s AS (SELECT cluster, CAST(starttime AS DATE) AS day, count(DISTINCT query) AS queries, CAST(sum("rows") AS BIGINT) AS rows_scanned
      FROM (SELECT DISTINCT * FROM scan_log) GROUP BY ALL),
pp AS (SELECT cluster, snapshot_ts, count(*) FILTER (WHERE trim(state) = 'Running') AS r,
              count(*) FILTER (WHERE trim(state) = 'QueuedWaiting') AS q
       FROM (SELECT DISTINCT * FROM wlm_states) GROUP BY ALL),
pk AS (SELECT cluster, CAST(snapshot_ts AS DATE) AS day, max(r) AS peak_running, max(q) AS peak_queued FROM pp GROUP BY ALL),
c AS (SELECT cluster, CAST(ts AS DATE) AS day, avg(value) AS mean_cpu FROM (SELECT DISTINCT * FROM hw_samples)
      WHERE metric = 'CPUUtilization' AND unit = 'Percent' GROUP BY ALL),
b AS (SELECT cluster, CAST(snapshot_ts AS DATE) AS day, max(n) AS peak_disk_mb
      FROM (SELECT cluster, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM block_list) GROUP BY ALL) GROUP BY ALL)
SELECT d.cluster, d.day, d.polls, coalesce(s.queries, 0) AS queries, coalesce(s.rows_scanned, 0) AS rows_scanned,
       coalesce(pk.peak_running, 0) AS peak_running, coalesce(pk.peak_queued, 0) AS peak_queued,
       c.mean_cpu, b.peak_disk_mb
FROM d LEFT JOIN s USING (cluster, day) LEFT JOIN pk USING (cluster, day)
LEFT JOIN c USING (cluster, day) LEFT JOIN b USING (cluster, day)
