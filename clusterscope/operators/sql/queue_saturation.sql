-- Slots in use and waiting queries per poll and queue, next to the settings valid at the poll.
WITH p AS (SELECT DISTINCT cluster, snapshot_ts FROM polls WHERE NOT coalesce(list_contains(failed_statements, 'wlm_states'), false)),
x AS (SELECT p.*, (SELECT max(c.snapshot_ts) FROM queue_config c WHERE c.cluster = p.cluster AND c.snapshot_ts <= p.snapshot_ts) AS exported FROM p),
c AS (SELECT DISTINCT x.cluster, x.snapshot_ts, service_class, rtrim(queue_name) AS queue_name, num_slots AS configured_slots
      FROM x JOIN queue_config q ON q.cluster = x.cluster AND q.snapshot_ts = x.exported),
w AS (SELECT cluster, snapshot_ts, service_class, sum(slot_count) FILTER (trim(state) = 'Running')::BIGINT AS running,
        count(*) FILTER (trim(state) = 'QueuedWaiting') AS queued
      FROM (SELECT DISTINCT * FROM wlm_states) SEMI JOIN p USING (cluster, snapshot_ts) GROUP BY ALL)
SELECT cluster, snapshot_ts, service_class, queue_name, coalesce(running, 0) AS running_slots, configured_slots, coalesce(queued, 0) AS queued,
       CASE WHEN configured_slots >= 1 THEN coalesce(running, 0) / configured_slots::DOUBLE END AS saturation
FROM c FULL JOIN w USING (cluster, snapshot_ts, service_class)
