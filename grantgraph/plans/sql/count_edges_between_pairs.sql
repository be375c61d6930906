WITH p AS (SELECT DISTINCT src_label, src_id, dst_label, dst_id, label FROM graph_pairs)
SELECT p.src_label, p.src_id, p.dst_label, p.dst_id, p.label, count(e.edge_id) AS count
FROM p LEFT JOIN graph_edges e
  ON e.src_label = p.src_label AND e.src_id = p.src_id AND e.dst_label = p.dst_label AND e.dst_id = p.dst_id
 AND (p.label IS NULL OR e.label = p.label)
GROUP BY ALL
