-- The 10 most and least scanned tables per poll over one day.
WITH tp AS (
WITH st AS (
WITH p AS (SELECT DISTINCT cluster, snapshot_ts FROM tbl_info),
s AS (SELECT DISTINCT * FROM scan_log),
j AS (
  SELECT p.cluster, p.snapshot_ts, rtrim(s.perm_table_name) AS tablename, s.rows,
         epoch(date_trunc('second', s.endtime))::BIGINT
           - epoch(date_trunc('second', s.starttime))::BIGINT AS secs,
         s.starttime > p.snapshot_ts - INTERVAL 1 MONTH AS in_m1,
         s.starttime > p.snapshot_ts - INTERVAL 7 DAY AS in_w1,
         s.starttime > p.snapshot_ts - INTERVAL 1 DAY AS in_d1,
         s.starttime > p.snapshot_ts - INTERVAL 6 HOUR AS in_h6,
         s.starttime > p.snapshot_ts - INTERVAL 3 HOUR AS in_h3
  FROM p JOIN s ON s.cluster = p.cluster
   AND s.starttime < p.snapshot_ts
   AND s.starttime > p.snapshot_ts - INTERVAL 1 MONTH
   AND s.endtime > TIMESTAMP '2001-01-01 00:00:00')
SELECT cluster, snapshot_ts, tablename,
  count(*) FILTER (WHERE in_m1) AS m1_num_scan,
  CAST(trunc(sum(rows) FILTER (WHERE in_m1) / count(*) FILTER (WHERE in_m1)) AS BIGINT) AS m1_row_scan,
  trunc(sum(secs) FILTER (WHERE in_m1) / count(*) FILTER (WHERE in_m1))::DOUBLE AS m1_avg_time,
  nullif(count(*) FILTER (WHERE in_w1), 0) AS w1_num_scan,
  CAST(trunc(sum(rows) FILTER (WHERE in_w1) / count(*) FILTER (WHERE in_w1)) AS BIGINT) AS w1_row_scan,
  trunc(sum(secs) FILTER (WHERE in_w1) / count(*) FILTER (WHERE in_w1))::DOUBLE AS w1_avg_time,
  nullif(count(*) FILTER (WHERE in_d1), 0) AS d1_num_scan,
  CAST(trunc(sum(rows) FILTER (WHERE in_d1) / count(*) FILTER (WHERE in_d1)) AS BIGINT) AS d1_row_scan,
  trunc(sum(secs) FILTER (WHERE in_d1) / count(*) FILTER (WHERE in_d1))::DOUBLE AS d1_avg_time,
  nullif(count(*) FILTER (WHERE in_h6), 0) AS h6_num_scan,
  CAST(trunc(sum(rows) FILTER (WHERE in_h6) / count(*) FILTER (WHERE in_h6)) AS BIGINT) AS h6_row_scan,
  trunc(sum(secs) FILTER (WHERE in_h6) / count(*) FILTER (WHERE in_h6))::DOUBLE AS h6_avg_time,
  nullif(count(*) FILTER (WHERE in_h3), 0) AS h3_num_scan,
  CAST(trunc(sum(rows) FILTER (WHERE in_h3) / count(*) FILTER (WHERE in_h3)) AS BIGINT) AS h3_row_scan,
  trunc(sum(secs) FILTER (WHERE in_h3) / count(*) FILTER (WHERE in_h3))::DOUBLE AS h3_avg_time
FROM j GROUP BY cluster, snapshot_ts, tablename
)
SELECT t.cluster, t.snapshot_ts, t."schema" AS schemaname, t."table" AS tablename,
       t.pct_used AS pct_mem_used, t.unsorted AS unsorted_rows, t.stats_off AS "statistics",
       t.encoded AS is_encoded, t.diststyle,
       CASE WHEN t.sortkey1 LIKE '%INTERLEAVED%' THEN 'INTERLEAVED' ELSE t.sortkey1 END AS sortkey1,
       t.skew_sortkey1, t.skew_rows, st.m1_num_scan, st.m1_row_scan, st.m1_avg_time, st.w1_num_scan, st.w1_row_scan, st.w1_avg_time, st.d1_num_scan, st.d1_row_scan, st.d1_avg_time, st.h6_num_scan, st.h6_row_scan, st.h6_avg_time, st.h3_num_scan, st.h3_row_scan, st.h3_avg_time
FROM (SELECT DISTINCT * FROM tbl_info) t
LEFT JOIN st ON st.cluster = t.cluster AND st.snapshot_ts = t.snapshot_ts
            AND st.tablename = rtrim(t."table")
),
n AS (SELECT cluster, snapshot_ts, schemaname, tablename, coalesce(d1_num_scan, 0) AS num_scan FROM tp),
r AS (SELECT cluster, snapshot_ts, 'most' AS direction, schemaname, tablename, num_scan,
             row_number() OVER (PARTITION BY cluster, snapshot_ts ORDER BY num_scan DESC, schemaname, tablename) AS rank FROM n
      UNION ALL
      SELECT cluster, snapshot_ts, 'least', schemaname, tablename, num_scan,
             row_number() OVER (PARTITION BY cluster, snapshot_ts ORDER BY num_scan, schemaname, tablename) FROM n)
SELECT cluster, snapshot_ts, direction, rank, schemaname, tablename, num_scan FROM r WHERE rank <= 10
