-- Execution and queue time, rows scanned and spills per normalised SQL text.
WITH r AS (SELECT * FROM recents),
st AS (SELECT cluster, pid, starttime, min(query) AS text FROM r GROUP BY ALL),
f0 AS (SELECT cluster, pid, starttime,
         regexp_replace(regexp_replace(rtrim(text), '(?s)/\*.*?\*/', '', 'g'), '''(?:[^'']|'''')*''', '?', 'g') AS t1
       FROM st),
f1 AS (SELECT cluster, pid, starttime,
         regexp_replace(regexp_replace(t1, '(^|[^\p{L}\p{N}_])[0-9]+([^\p{L}\p{N}_]|$)', '\1?\2', 'g'),
                        '(^|[^\p{L}\p{N}_])[0-9]+([^\p{L}\p{N}_]|$)', '\1?\2', 'g') AS t2
       FROM f0),
fp AS (SELECT cluster, pid, starttime,
         trim(regexp_replace(lower(regexp_replace(t2, '\(\s*\?(?:\s*,\s*\?)*\s*\)', '(?)', 'g')), '\s+', ' ', 'g')) AS fingerprint
       FROM f1),
q AS (SELECT cluster, query, min(wlm_start_time) AS started, max(exec_time) AS x, max(queue_time) AS w FROM wlm_states GROUP BY ALL),
m AS (SELECT cluster, starttime, arg_min(fingerprint, pid) AS fingerprint FROM fp GROUP BY ALL),
sc AS (SELECT cluster, query, sum(rows) AS n FROM (SELECT DISTINCT * FROM scan_log) GROUP BY ALL),
sp AS (SELECT DISTINCT cluster, query FROM query_steps WHERE is_diskbased = 't'),
c AS (SELECT q.cluster, m.fingerprint, count(*) AS queries, sum(x) AS x, sum(w) AS w, sum(sc.n) AS n, count(sp.query) AS spilled
      FROM q JOIN m ON m.cluster = q.cluster AND m.starttime = q.started
      LEFT JOIN sc ON sc.cluster = q.cluster AND sc.query = q.query
      LEFT JOIN sp ON sp.cluster = q.cluster AND sp.query = q.query GROUP BY ALL),
a AS (SELECT cluster, fingerprint, count(*) AS statements FROM fp GROUP BY ALL)
SELECT a.cluster, a.fingerprint, a.statements, coalesce(c.queries, 0) AS queries, coalesce(x, 0) / 1e6 AS exec_s,
  coalesce(w, 0) / 1e6 AS queue_s, CAST(coalesce(n, 0) AS BIGINT) AS rows_scanned, coalesce(spilled, 0) AS spilled_queries,
  coalesce(x, 0) / nullif(CAST(sum(x) OVER (PARTITION BY a.cluster) AS DOUBLE), 0) AS exec_share
FROM a LEFT JOIN c ON c.cluster = a.cluster AND c.fingerprint = a.fingerprint
