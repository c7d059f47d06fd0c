-- Queries broadcasting the most rows per cluster.
WITH b AS (SELECT cluster, query, CAST(sum("rows") AS BIGINT) AS bcast_rows, CAST(sum(bytes) AS BIGINT) AS bcast_bytes
           FROM (SELECT DISTINCT * FROM bcast_log) GROUP BY ALL),
x AS (SELECT cluster, query, count(*) AS n FROM (SELECT DISTINCT * FROM explain_log)
      WHERE plannode LIKE '%DS_BCAST_INNER%' GROUP BY ALL),
r AS (SELECT b.*, coalesce(x.n, 0) AS inner_bcast_nodes,
             row_number() OVER (PARTITION BY b.cluster ORDER BY b.bcast_rows DESC, b.query) AS rank
      FROM b LEFT JOIN x USING (cluster, query))
SELECT cluster, rank, query, bcast_rows, bcast_bytes, inner_bcast_nodes FROM r WHERE rank <= 20
