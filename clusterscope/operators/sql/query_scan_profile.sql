-- Per poll, running query and scanned table: range-scan share, mean rows, mean seconds.
WITH w AS (SELECT DISTINCT * FROM wlm_states WHERE trim(state) = 'Running'),
s AS (SELECT DISTINCT * FROM scan_log)
SELECT w.cluster, w.snapshot_ts, w.query AS query_id, w.service_class AS queue,
       rtrim(s.perm_table_name) AS tablename,
       w.wlm_start_time + INTERVAL '5 hours 30 minutes' AS query_start_time,
       100.0 * count(*) FILTER (WHERE s.is_rrscan = 't') / count(*) AS range_scan_pct,
       CAST(trunc(sum(s.rows) / count(*)) AS BIGINT) AS rows_scan,
       CAST(trunc(sum(epoch(date_trunc('second', s.endtime))::BIGINT
                      - epoch(date_trunc('second', s.starttime))::BIGINT) / count(*)) AS BIGINT)
           AS avg_time
FROM w JOIN s ON s.cluster = w.cluster AND s.query = w.query AND s.starttime <= w.snapshot_ts
GROUP BY ALL
