-- Node hours by month and user, shared at each poll by the slots of running queries.
WITH p AS (SELECT DISTINCT cluster, snapshot_ts, num_nodes FROM polls WHERE NOT coalesce(list_contains(failed_statements, 'wlm_states'), false)),
r AS (SELECT cluster, snapshot_ts, query, greatest(slot_count, 1) AS slots FROM (SELECT DISTINCT * FROM wlm_states) WHERE trim(state) = 'Running'),
x AS (SELECT p.*, date_trunc('month', snapshot_ts)::DATE AS month, query,
        num_nodes / 60 * coalesce(slots / sum(slots) OVER (PARTITION BY cluster, snapshot_ts), 1) AS hours
      FROM p LEFT JOIN r USING (cluster, snapshot_ts)),
u AS (SELECT cluster, query, min(userid) AS userid FROM query_steps GROUP BY ALL),
l AS (SELECT cluster, oid AS userid, any_value(name) AS username FROM catalog WHERE kind = 'user' AND (cluster, snapshot_ts) IN (
        SELECT (cluster, max(snapshot_ts)) FROM catalog WHERE kind = 'user' GROUP BY cluster) GROUP BY ALL),
g AS (SELECT x.cluster, month, x.query IS NULL AS idle, userid, count(DISTINCT x.query) AS queries, sum(hours) AS node_hours
      FROM x LEFT JOIN u ON u.cluster = x.cluster AND u.query = x.query GROUP BY ALL)
SELECT g.cluster, month, idle, g.userid, username, queries, node_hours,
       node_hours / nullif(sum(node_hours) OVER (PARTITION BY g.cluster, month), 0) AS cost_share
FROM g LEFT JOIN l ON l.cluster = g.cluster AND l.userid = g.userid
