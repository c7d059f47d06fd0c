-- Daily scans per table name against the same weekday a week earlier, days without scans included.
WITH d AS (SELECT cluster, rtrim(perm_table_name) AS tablename, CAST(starttime AS DATE) AS day,
                  count(*) AS scans
           FROM (SELECT DISTINCT * FROM scan_log) GROUP BY ALL),
w AS (SELECT cluster, tablename, CAST(day + INTERVAL 7 DAY AS DATE) AS day, scans FROM d),
b AS (SELECT cluster, tablename, day, coalesce(d.scans, 0) AS scans, coalesce(w.scans, 0) AS scans_week_before
      FROM d FULL JOIN w USING (cluster, tablename, day))
SELECT cluster, tablename, day, scans, scans_week_before, scans - scans_week_before AS change,
       CASE WHEN scans_week_before > 0 THEN (scans - scans_week_before)::DOUBLE / scans_week_before END AS change_ratio
FROM b JOIN (SELECT cluster, max(day) AS last FROM d GROUP BY cluster) USING (cluster)
WHERE day <= last
