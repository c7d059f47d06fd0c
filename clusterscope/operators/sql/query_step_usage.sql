-- Working memory and disk-based steps per poll, query and user name.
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
          GROUP BY st.cluster, st.snapshot_ts, st.query, u.username)
SELECT cluster, snapshot_ts, query, username, workmem, num_diskhits FROM usage
