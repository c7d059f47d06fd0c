-- Running queries that spilled to disk and their working-memory peaks per queue and day.
WITH w AS (SELECT DISTINCT * FROM wlm_states),
st AS (SELECT cluster, snapshot_ts, query, count(*) FILTER (WHERE is_diskbased = 't') AS hits,
              sum(workmem) AS wm
       FROM (SELECT DISTINCT * FROM query_steps) GROUP BY ALL),
q AS (SELECT w.cluster, w.service_class, CAST(w.snapshot_ts AS DATE) AS day, w.query,
             bool_or(st.hits > 0) AS spilled, max(st.wm) AS peak
      FROM w LEFT JOIN st ON st.cluster = w.cluster AND st.snapshot_ts = w.snapshot_ts AND st.query = w.query
      WHERE trim(w.state) = 'Running' GROUP BY ALL)
SELECT cluster, service_class, day, count(*) AS running_queries,
       count(*) FILTER (WHERE coalesce(spilled, false)) AS spilling_queries,
       (count(*) FILTER (WHERE coalesce(spilled, false)))::DOUBLE / count(*) AS spill_share,
       max(peak) / 1e9 AS max_peak_workmem_gb, avg(peak) / 1e9 AS mean_peak_workmem_gb
FROM q GROUP BY cluster, service_class, day
