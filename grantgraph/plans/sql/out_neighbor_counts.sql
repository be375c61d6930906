SELECT v.label, v.id, count(e.dst_id) AS count, count(DISTINCT e.dst_id) AS distinct_count
FROM graph_vertices v LEFT JOIN graph_edges e
  ON e.src_label = v.label AND e.src_id = v.id AND e.label = 'CITES' AND e.dst_label = 'PATENT'
GROUP BY v.label, v.id
