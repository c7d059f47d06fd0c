-- Repeated statement shapes per cluster, by normalised SQL text.
WITH r AS (SELECT * FROM recents),
st AS (SELECT cluster, pid, starttime, min(query) AS text FROM r GROUP BY ALL),
us AS (SELECT DISTINCT cluster, pid, starttime, rtrim(user_name) AS u FROM r WHERE user_name IS NOT NULL),
f0 AS (SELECT cluster, pid, starttime,
         regexp_replace(regexp_replace(rtrim(text), '(?s)/\*.*?\*/', '', 'g'), '''(?:[^'']|'''')*''', '?', 'g') AS t1
       FROM st),
f1 AS (SELECT cluster, pid, starttime,
         regexp_replace(regexp_replace(t1, '(^|[^\p{L}\p{N}_])[0-9]+([^\p{L}\p{N}_]|$)', '\1?\2', 'g'),
                        '(^|[^\p{L}\p{N}_])[0-9]+([^\p{L}\p{N}_]|$)', '\1?\2', 'g') AS t2
       FROM f0),
fp AS (SELECT cluster, pid, starttime,
         trim(regexp_replace(lower(regexp_replace(t2, '\(\s*\?(?:\s*,\s*\?)*\s*\)', '(?)', 'g')), '\s+', ' ', 'g')) AS fingerprint
       FROM f1)
SELECT fp.cluster, fp.fingerprint, count(DISTINCT (fp.pid, fp.starttime)) AS statements,
       count(DISTINCT us.u) AS users, min(fp.starttime) AS first_start, max(fp.starttime) AS last_start
FROM fp LEFT JOIN us ON us.cluster = fp.cluster AND us.pid = fp.pid AND us.starttime = fp.starttime
GROUP BY fp.cluster, fp.fingerprint
