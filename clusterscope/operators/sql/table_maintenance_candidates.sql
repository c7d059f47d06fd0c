-- Tables of each cluster's latest snapshot needing vacuum, statistics or a new dist key.
WITH latest AS (SELECT cluster, max(snapshot_ts) AS snapshot_ts FROM tbl_info GROUP BY cluster),
f AS (SELECT DISTINCT t.cluster, t.snapshot_ts, t."schema", t."table", t.table_id, t.unsorted,
             t.stats_off, t.skew_rows,
             coalesce(t.unsorted > 20, false) AS needs_vacuum,
             coalesce(t.stats_off > 10, false) AS needs_analyze,
             coalesce(t.skew_rows > 4, false) AS skewed
      FROM tbl_info t JOIN latest USING (cluster, snapshot_ts))
SELECT * FROM f WHERE needs_vacuum OR needs_analyze OR skewed
