-- Running queries and their shares, by slots, of those that waited in their queue at the same polls.
WITH w AS (SELECT DISTINCT * FROM wlm_states),
r AS (SELECT cluster, snapshot_ts, service_class, query, slot_count,
        sum(slot_count) OVER (PARTITION BY cluster, snapshot_ts, service_class) AS slots FROM w WHERE trim(state) = 'Running'),
p AS (SELECT r.*, q.query AS held, q.xid, q.task FROM r JOIN w q USING (cluster, snapshot_ts, service_class) WHERE trim(q.state) = 'QueuedWaiting'),
u AS (SELECT cluster, query, min(userid) AS userid FROM query_steps GROUP BY ALL),
l AS (SELECT cluster, oid AS userid, any_value(name) AS username FROM catalog WHERE kind = 'user' AND (cluster, snapshot_ts) IN (
        SELECT (cluster, max(snapshot_ts)) FROM catalog WHERE kind = 'user' GROUP BY cluster) GROUP BY ALL)
SELECT p.cluster, p.query, any_value(username) AS username, count(DISTINCT snapshot_ts) AS blocked_polls, count(DISTINCT held) AS blocked_queries,
       sum(CASE WHEN slots = 0 THEN 0 ELSE slot_count / slots::DOUBLE END) AS blame
FROM p LEFT JOIN u ON u.cluster = p.cluster AND u.query = p.query LEFT JOIN l ON l.cluster = p.cluster AND l.userid = u.userid
GROUP BY p.cluster, p.query
