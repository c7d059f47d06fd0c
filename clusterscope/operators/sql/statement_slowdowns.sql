-- Median time of each statement shape by week, and its change since the week before in which it ran.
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
d AS (SELECT cluster, pid, starttime, max(duration) / 1e6 AS s FROM recents GROUP BY ALL HAVING bool_or(status = 'Done')),
m AS (SELECT cluster, fingerprint, date_trunc('week', starttime)::DATE AS week, count(*) AS statements, median(s) AS median_s
      FROM fp JOIN d USING (cluster, pid, starttime) GROUP BY ALL)
SELECT *, lag(week) OVER w AS previous_week, lag(median_s) OVER w AS previous_median_s, median_s / nullif(lag(median_s) OVER w, 0) AS slowdown
FROM m WINDOW w AS (PARTITION BY cluster, fingerprint ORDER BY week)
