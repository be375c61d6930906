WITH d AS (
  SELECT v.*,
    (SELECT count(*) FROM graph_edges e WHERE e.dst_label = v.label AND e.dst_id = v.id) AS in_degree,
    (SELECT count(*) FROM graph_edges e WHERE e.src_label = v.label AND e.src_id = v.id) AS out_degree
  FROM graph_vertices v
)
SELECT *, in_degree + out_degree AS degree FROM d WHERE in_degree >= 5 AND out_degree = 0
