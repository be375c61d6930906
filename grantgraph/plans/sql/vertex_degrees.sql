SELECT v.label, v.id,
  (SELECT count(*) FROM graph_edges e WHERE e.src_label = v.label AND e.src_id = v.id) AS out_degree,
  (SELECT count(*) FROM graph_edges e WHERE e.dst_label = v.label AND e.dst_id = v.id) AS in_degree,
  (SELECT count(*) FROM graph_edges e WHERE e.src_label = v.label AND e.src_id = v.id)
  + (SELECT count(*) FROM graph_edges e WHERE e.dst_label = v.label AND e.dst_id = v.id) AS degree
FROM graph_vertices v
