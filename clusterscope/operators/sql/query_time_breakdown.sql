-- Seconds of each query by activity. Time is cut at every start and end, and each piece looked up in the intervals.
WITH i AS (SELECT DISTINCT cluster, query, starttime, endtime, 1 AS scan FROM scan_log
           WHERE endtime > TIMESTAMP '2001-01-01' AND endtime >= starttime
           UNION ALL SELECT DISTINCT cluster, query, starttime, endtime, 0 FROM bcast_log
           WHERE endtime > TIMESTAMP '2001-01-01' AND endtime >= starttime),
c AS (SELECT cluster, query, starttime AS moment FROM i UNION SELECT cluster, query, endtime FROM i),
p AS (SELECT cluster, query, moment, lead(moment) OVER (PARTITION BY cluster, query ORDER BY moment) AS upto FROM c),
k AS (SELECT p.cluster, p.query, moment, epoch_us(any_value(upto)) - epoch_us(moment) AS us, max(scan) AS scan
      FROM p LEFT JOIN i ON i.cluster = p.cluster AND i.query = p.query AND i.starttime <= moment AND i.endtime >= upto
      GROUP BY p.cluster, p.query, moment),
s AS (SELECT cluster, query, coalesce(sum(us), 0) / 1e6 AS span_s, coalesce(sum(us) FILTER (scan = 1), 0) / 1e6 AS scan_s,
        coalesce(sum(us) FILTER (scan = 0), 0) / 1e6 AS broadcast_s, coalesce(sum(us) FILTER (scan IS NULL), 0) / 1e6 AS other_s
      FROM k GROUP BY ALL),
w AS (SELECT cluster, query, max(queue_time) / 1e6 AS wait_s FROM wlm_states GROUP BY ALL),
t AS (SELECT s.*, wait_s, greatest(coalesce(wait_s, 0), scan_s, broadcast_s, other_s) AS most FROM s LEFT JOIN w USING (cluster, query))
SELECT cluster, query, wait_s, span_s, scan_s, broadcast_s, other_s,
       CASE most WHEN coalesce(wait_s, 0) THEN 'wait' WHEN scan_s THEN 'scan' WHEN broadcast_s THEN 'broadcast' ELSE 'other' END AS main_cause
FROM t
