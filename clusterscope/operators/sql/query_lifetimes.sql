-- Each query's observed life in the queue.
WITH w AS (SELECT DISTINCT * FROM wlm_states)
SELECT cluster, query, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_ts) AS polls_seen,
       arg_min(trim(state), (snapshot_ts, trim(state))) AS first_state,
       arg_min(trim(state), (-epoch_us(snapshot_ts), trim(state))) AS last_state,
       bool_or(trim(state) = 'QueuedWaiting') AS was_queued, max(exec_time) AS max_exec_time,
       max(queue_time) AS max_queue_time, min(wlm_start_time) AS wlm_start_time
FROM w GROUP BY cluster, query
