-- Table history: sentinel-filled table profiles folded per schema and table.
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
f AS (SELECT cluster, snapshot_ts, rtrim(schemaname) AS schemaname, rtrim(tablename) AS tablename, coalesce("pct_mem_used", 19700101) AS "pct_mem_used", coalesce("unsorted_rows", 19700101) AS "unsorted_rows", coalesce("statistics", 19700101) AS "statistics", coalesce("is_encoded", '19700101') AS "is_encoded", coalesce("diststyle", '19700101') AS "diststyle", coalesce("sortkey1", '19700101') AS "sortkey1", coalesce("skew_sortkey1", 19700101) AS "skew_sortkey1", coalesce("skew_rows", 19700101) AS "skew_rows", coalesce("m1_num_scan", 19700101) AS "m1_num_scan", coalesce("m1_row_scan", 19700101) AS "m1_row_scan", coalesce("m1_avg_time", 19700101) AS "m1_avg_time", coalesce("w1_num_scan", 19700101) AS "w1_num_scan", coalesce("w1_row_scan", 19700101) AS "w1_row_scan", coalesce("w1_avg_time", 19700101) AS "w1_avg_time", coalesce("d1_num_scan", 19700101) AS "d1_num_scan", coalesce("d1_row_scan", 19700101) AS "d1_row_scan", coalesce("d1_avg_time", 19700101) AS "d1_avg_time", coalesce("h6_num_scan", 19700101) AS "h6_num_scan", coalesce("h6_row_scan", 19700101) AS "h6_row_scan", coalesce("h6_avg_time", 19700101) AS "h6_avg_time", coalesce("h3_num_scan", 19700101) AS "h3_num_scan", coalesce("h3_row_scan", 19700101) AS "h3_row_scan", coalesce("h3_avg_time", 19700101) AS "h3_avg_time" FROM tp),
r AS (SELECT cluster, schemaname, tablename, max({'ts': snapshot_ts, 'pct_mem_used': "pct_mem_used", 'unsorted_rows': "unsorted_rows", 'statistics': "statistics", 'is_encoded': "is_encoded", 'diststyle': "diststyle", 'sortkey1': "sortkey1", 'skew_sortkey1': "skew_sortkey1", 'skew_rows': "skew_rows", 'm1_num_scan': "m1_num_scan", 'm1_row_scan': "m1_row_scan", 'm1_avg_time': "m1_avg_time", 'w1_num_scan': "w1_num_scan", 'w1_row_scan': "w1_row_scan", 'w1_avg_time': "w1_avg_time", 'd1_num_scan': "d1_num_scan", 'd1_row_scan': "d1_row_scan", 'd1_avg_time': "d1_avg_time", 'h6_num_scan': "h6_num_scan", 'h6_row_scan': "h6_row_scan", 'h6_avg_time': "h6_avg_time", 'h3_num_scan': "h3_num_scan", 'h3_row_scan': "h3_row_scan", 'h3_avg_time': "h3_avg_time"}) AS r
      FROM f GROUP BY cluster, schemaname, tablename)
SELECT cluster, schemaname, tablename, r['pct_mem_used'] AS "pct_mem_used", r['unsorted_rows'] AS "unsorted_rows", r['statistics'] AS "statistics", r['is_encoded'] AS "is_encoded", r['diststyle'] AS "diststyle", r['sortkey1'] AS "sortkey1", r['skew_sortkey1'] AS "skew_sortkey1", r['skew_rows'] AS "skew_rows", r['m1_num_scan'] AS "m1_num_scan", r['m1_row_scan'] AS "m1_row_scan", r['m1_avg_time'] AS "m1_avg_time", r['w1_num_scan'] AS "w1_num_scan", r['w1_row_scan'] AS "w1_row_scan", r['w1_avg_time'] AS "w1_avg_time", r['d1_num_scan'] AS "d1_num_scan", r['d1_row_scan'] AS "d1_row_scan", r['d1_avg_time'] AS "d1_avg_time", r['h6_num_scan'] AS "h6_num_scan", r['h6_row_scan'] AS "h6_row_scan", r['h6_avg_time'] AS "h6_avg_time", r['h3_num_scan'] AS "h3_num_scan", r['h3_row_scan'] AS "h3_row_scan", r['h3_avg_time'] AS "h3_avg_time", r['ts'] AS last_modified_on FROM r
