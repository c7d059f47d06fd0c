-- Health figures of every table at each table-statistics poll.
SELECT cluster, snapshot_ts, "schema" AS schemaname, "table" AS tablename, pct_used AS pct_mem_used,
       unsorted AS unsorted_rows, stats_off AS "statistics", encoded AS is_encoded, diststyle,
       CASE WHEN sortkey1 LIKE '%INTERLEAVED%' THEN 'INTERLEAVED' ELSE sortkey1 END AS sortkey1,
       skew_sortkey1, skew_rows
FROM (SELECT DISTINCT * FROM tbl_info)
