-- Query history with queries older than the cluster's latest poll marked Done.
WITH prof AS (
WITH w AS (SELECT DISTINCT * FROM wlm_states),
st AS (SELECT DISTINCT * FROM query_steps),
u AS (SELECT cluster, snapshot_ts AS export_ts, oid AS userid, name AS username
      FROM catalog WHERE kind = 'user'),
ex AS (SELECT DISTINCT cluster, export_ts FROM u),
sp AS (SELECT DISTINCT cluster, snapshot_ts FROM st),
at_export AS (SELECT sp.cluster, sp.snapshot_ts, max(ex.export_ts) AS export_ts
         FROM sp LEFT JOIN ex ON ex.cluster = sp.cluster AND ex.export_ts <= sp.snapshot_ts
         GROUP BY sp.cluster, sp.snapshot_ts),
usage AS (SELECT st.cluster, st.snapshot_ts, st.query, u.username,
                 sum(st.workmem) / 1e9 AS workmem,
                 count(*) FILTER (WHERE st.is_diskbased = 't') AS num_diskhits
          FROM st JOIN at_export ON at_export.cluster = st.cluster AND at_export.snapshot_ts = st.snapshot_ts
          LEFT JOIN u ON u.cluster = st.cluster AND u.export_ts = at_export.export_ts
                     AND u.userid = st.userid
          GROUP BY st.cluster, st.snapshot_ts, st.query, u.username),
b AS (SELECT w.cluster, w.snapshot_ts, w.query, CAST(sum(bl.rows) AS BIGINT) AS bcast_rows
      FROM w JOIN (SELECT DISTINCT * FROM bcast_log) bl
        ON bl.cluster = w.cluster AND bl.query = w.query AND bl.logged_ts <= w.snapshot_ts
      GROUP BY w.cluster, w.snapshot_ts, w.query),
x AS (SELECT w.cluster, w.snapshot_ts, w.query, count(*) AS inner_bcast_count
      FROM w JOIN (SELECT DISTINCT * FROM explain_log) e
        ON e.cluster = w.cluster AND e.query = w.query AND e.logged_ts <= w.snapshot_ts
      WHERE trim(w.state) = 'Running' AND e.plannode LIKE '%DS_BCAST_INNER%'
      GROUP BY w.cluster, w.snapshot_ts, w.query)
SELECT w.cluster, w.snapshot_ts, w.query AS query_id, trim(w.state) AS state,
       w.service_class AS queue, w.wlm_start_time + INTERVAL '5 hours 30 minutes' AS starttime,
       w.slot_count, usage.username, x.inner_bcast_count, b.bcast_rows,
       w.exec_time / 1e6 AS exec_time, w.queue_time / 1e6 AS queue_time, usage.workmem,
       coalesce(usage.num_diskhits, 0) AS num_diskhits
FROM w
LEFT JOIN usage ON usage.cluster = w.cluster AND usage.snapshot_ts = w.snapshot_ts
               AND usage.query = w.query
LEFT JOIN b ON b.cluster = w.cluster AND b.snapshot_ts = w.snapshot_ts AND b.query = w.query
LEFT JOIN x ON x.cluster = w.cluster AND x.snapshot_ts = w.snapshot_ts AND x.query = w.query
),
f AS (SELECT cluster, snapshot_ts, query_id, state, coalesce(queue, 0) AS queue, starttime,
              coalesce(slot_count, 0) AS slot_count, coalesce(username, 'NULL') AS username,
              coalesce(inner_bcast_count, 0) AS inner_bcast_count, coalesce(bcast_rows, 0) AS bcast_rows,
              coalesce(exec_time, 0) AS exec_time, coalesce(queue_time, 0) AS queue_time,
              coalesce(workmem, 0) AS workmem, coalesce(num_diskhits, 0) AS num_diskhits FROM prof),
pp AS (SELECT cluster, snapshot_ts, query_id,
              arg_min({'username': username, 'state': state, 'queue': queue, 'starttime': starttime,
                       'slot_count': slot_count, 'inner_bcast_count': inner_bcast_count,
                       'bcast_rows': bcast_rows, 'exec_time': exec_time, 'queue_time': queue_time,
                       'workmem': workmem}, username) AS r,
              sum(num_diskhits) AS hits
       FROM f GROUP BY cluster, snapshot_ts, query_id),
h AS (SELECT cluster, query_id, arg_min(r.username, snapshot_ts) AS username,
             CAST(sum(hits) AS BIGINT) AS num_diskhits, arg_max(r, snapshot_ts) AS l,
             max(snapshot_ts) AS last_modified_on
      FROM pp GROUP BY cluster, query_id)
SELECT h.cluster, h.query_id,
       CASE WHEN h.last_modified_on < p.newest THEN 'Done' ELSE h.l.state END AS state, h.last_modified_on
FROM h LEFT JOIN (SELECT cluster, max(snapshot_ts) AS newest FROM polls GROUP BY cluster) p USING (cluster)
