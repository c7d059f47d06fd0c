-- Table statistics rows at polls due under a 1000-poll cadence.
SELECT DISTINCT t.* FROM tbl_info t
WHERE EXISTS (SELECT 1 FROM polls p WHERE p.cluster = t.cluster AND p.snapshot_ts = t.snapshot_ts AND p.tick % 1000 = 0)
