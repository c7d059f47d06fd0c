-- Each user's statements grouped into sessions split by more than 30 idle minutes.
WITH st AS (SELECT cluster, pid, starttime, min(rtrim(user_name)) AS user_name FROM recents
            WHERE user_name IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN starttime - lag(starttime) OVER (PARTITION BY cluster, user_name ORDER BY starttime)
                      > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS cut FROM st),
s AS (SELECT *, sum(cut) OVER (PARTITION BY cluster, user_name ORDER BY starttime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT cluster, user_name, min(starttime) AS session_start, max(starttime) AS session_end, count(*) AS statements
FROM s GROUP BY cluster, user_name, sid
