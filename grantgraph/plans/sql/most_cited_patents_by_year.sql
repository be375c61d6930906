WITH c AS (
  SELECT v.year, v.id, count(*) AS citations
  FROM graph_vertices v JOIN graph_edges e
    ON e.dst_label = 'PATENT' AND e.dst_id = v.id AND e.label = 'CITES'
  WHERE v.label = 'PATENT' AND v.year IS NOT NULL
  GROUP BY 1, 2
)
SELECT year, rank, id, citations FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY citations DESC, id) AS INTEGER) AS rank, id, citations FROM c
) WHERE rank <= 10
