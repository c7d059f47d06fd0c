-- Queue counts and mean times per poll and queue, from the queue snapshot.
WITH w AS (SELECT DISTINCT * FROM wlm_states)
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
