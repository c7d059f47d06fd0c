-- Session and queue gauges of every poll with zero defaults for empty metrics.
WITH p AS (SELECT DISTINCT cluster, snapshot_ts,
                  NOT coalesce(list_contains(failed_statements, 'wlm_states'), false) AS ok FROM polls),
ws AS (
WITH w AS (SELECT DISTINCT w0.* FROM wlm_states w0 JOIN p ON p.cluster = w0.cluster AND p.snapshot_ts = w0.snapshot_ts AND p.ok)
SELECT cluster, snapshot_ts, service_class,
       count(*) FILTER (WHERE trim(state) = 'Running') AS running,
       count(*) FILTER (WHERE trim(state) = 'QueuedWaiting') AS queued,
       count(*) FILTER (WHERE trim(state) = 'Returning') AS returning,
       avg(exec_time) FILTER (WHERE trim(state) = 'Running') AS running_avg_time,
       avg(queue_time) FILTER (WHERE trim(state) = 'QueuedWaiting') AS queued_avg_time,
       avg(exec_time) FILTER (WHERE trim(state) = 'Returning') AS returning_avg_time
FROM w
WHERE trim(state) IN ('Running', 'QueuedWaiting', 'Returning')
GROUP BY cluster, snapshot_ts, service_class
),
rq AS (SELECT r.cluster, r.snapshot_ts, 'RunningQueries' AS metric, rtrim(r.user_name) AS key, count(*)::DOUBLE AS value
       FROM (SELECT DISTINCT * FROM recents) r JOIN p ON p.cluster = r.cluster AND p.snapshot_ts = r.snapshot_ts
       WHERE r.status = 'Running' AND r.user_name IS NOT NULL GROUP BY ALL),
wm AS (SELECT cluster, snapshot_ts, 'WlmRunningQueries' AS metric, CAST(service_class AS VARCHAR) AS key, running::DOUBLE AS value FROM ws WHERE running > 0
       UNION ALL SELECT cluster, snapshot_ts, 'WlmQueuedQueries', CAST(service_class AS VARCHAR), queued::DOUBLE FROM ws WHERE queued > 0
       UNION ALL SELECT cluster, snapshot_ts, 'WlmReturningQueries', CAST(service_class AS VARCHAR), "returning"::DOUBLE FROM ws WHERE "returning" > 0
       UNION ALL SELECT cluster, snapshot_ts, 'WlmRunningQueriesAvgTime', CAST(service_class AS VARCHAR), running_avg_time FROM ws WHERE running_avg_time IS NOT NULL
       UNION ALL SELECT cluster, snapshot_ts, 'WlmQueuedQueriesAvgTime', CAST(service_class AS VARCHAR), queued_avg_time FROM ws WHERE queued_avg_time IS NOT NULL
       UNION ALL SELECT cluster, snapshot_ts, 'WlmReturningQueriesAvgTime', CAST(service_class AS VARCHAR), returning_avg_time FROM ws WHERE returning_avg_time IS NOT NULL),
x AS (SELECT * FROM rq UNION ALL SELECT * FROM wm),
c AS (SELECT cluster, snapshot_ts, 'RunningQueries' AS metric FROM p
      UNION ALL SELECT p.cluster, p.snapshot_ts, m.metric FROM p CROSS JOIN (VALUES ('WlmRunningQueries'), ('WlmQueuedQueries'),
        ('WlmReturningQueries'), ('WlmRunningQueriesAvgTime'), ('WlmQueuedQueriesAvgTime'), ('WlmReturningQueriesAvgTime')) m(metric) WHERE p.ok),
d AS (SELECT c.cluster, c.snapshot_ts, c.metric, 'default' AS key, 0.0::DOUBLE AS value FROM c
      WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.cluster = c.cluster AND x.snapshot_ts = c.snapshot_ts AND x.metric = c.metric))
SELECT cluster, snapshot_ts, 'redshift.' || metric || '.' || key || '.' || cluster AS name, value
FROM (SELECT * FROM x UNION ALL SELECT * FROM d)
