SELECT v.label, v.id, count(e.src_id) AS count, count(DISTINCT e.src_id) AS distinct_count
FROM graph_vertices v LEFT JOIN graph_edges e
  ON e.dst_label = v.label AND e.dst_id = v.id AND e.src_label = 'PATENT'
GROUP BY v.label, v.id
