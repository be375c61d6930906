WITH d AS (
  SELECT v.label, v.id,
    (SELECT count(*) FROM graph_edges e WHERE e.dst_label = v.label AND e.dst_id = v.id) AS in_degree,
    (SELECT count(*) FROM graph_edges e WHERE e.src_label = v.label AND e.src_id = v.id) AS out_degree
  FROM graph_vertices v
)
SELECT label, id, in_degree, out_degree, in_degree + out_degree AS degree,
       CAST(row_number() OVER (ORDER BY in_degree + out_degree DESC, label, id) AS INTEGER) AS rank
FROM d ORDER BY rank LIMIT 20
