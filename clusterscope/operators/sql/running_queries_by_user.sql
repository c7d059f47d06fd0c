-- Running statements per poll and right-trimmed user name.
SELECT cluster, snapshot_ts, rtrim(user_name) AS user_name, count(*) AS running
FROM (SELECT DISTINCT * FROM recents) WHERE status = 'Running' AND user_name IS NOT NULL
GROUP BY ALL
