SELECT * FROM graph_edges e
WHERE NOT EXISTS (SELECT 1 FROM edge_changes u
  WHERE u.action = 'delete' AND e.src_label = u.src_label AND e.src_id = u.src_id
    AND e.dst_label = u.dst_label AND e.dst_id = u.dst_id
    AND (u.label IS NULL OR u.label = e.label) AND (u.edge_id IS NULL OR u.edge_id = e.edge_id))
