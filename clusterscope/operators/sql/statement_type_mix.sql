-- Statements per cluster, user, day and statement type.
WITH st AS (SELECT cluster, pid, starttime, min(query) AS text, min(rtrim(user_name)) AS user_name
            FROM recents GROUP BY cluster, pid, starttime),
w AS (SELECT *, lower(regexp_extract(regexp_replace(text, '(?s)^(?:\s|/\*.*?\*/)*', ''), '^([\p{L}\p{N}_]+)', 1)) AS word FROM st)
SELECT cluster, user_name, CAST(starttime AS DATE) AS day,
       CASE WHEN word IN ('select', 'with', 'insert', 'copy', 'update', 'delete') THEN word ELSE 'other' END AS statement_type,
       count(*) AS statements
FROM w GROUP BY ALL
