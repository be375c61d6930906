SELECT k.*, e.found IS NOT NULL AS found, e.share, e.since_year
FROM (
  SELECT DISTINCT src_label, src_id, dst_label, dst_id, label, edge_id FROM edge_changes
  WHERE src_label IS NOT NULL AND src_id IS NOT NULL AND dst_label IS NOT NULL AND dst_id IS NOT NULL
    AND label IS NOT NULL AND edge_id IS NOT NULL
) k LEFT JOIN (SELECT *, 1 AS found FROM graph_edges) e USING (src_label, src_id, dst_label, dst_id, label, edge_id)
