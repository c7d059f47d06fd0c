-- Each poll's latest successful queue snapshot at or before it.
WITH p AS (SELECT DISTINCT cluster, snapshot_ts,
                  NOT coalesce(list_contains(failed_statements, 'wlm_states'), false) AS ok FROM polls),
a AS (SELECT p.cluster, p.snapshot_ts, (SELECT max(q.snapshot_ts) FROM p q WHERE q.cluster = p.cluster
                                        AND q.ok AND q.snapshot_ts <= p.snapshot_ts) AS as_of_ts FROM p)
SELECT a.cluster, a.snapshot_ts, a.as_of_ts, w.xid, w.task, w.query, w.service_class, w.slot_count,
       w.wlm_start_time, w.state, w.queue_time, w.exec_time
FROM a JOIN (SELECT DISTINCT * FROM wlm_states) w ON w.cluster = a.cluster AND w.snapshot_ts = a.as_of_ts
