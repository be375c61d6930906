SELECT * FROM graph_edges e
WHERE EXISTS (SELECT 1 FROM graph_pairs p
  WHERE p.src_label = e.src_label AND p.src_id = e.src_id AND p.dst_label = e.dst_label AND p.dst_id = e.dst_id
    AND (p.label IS NULL OR p.label = e.label))
