WITH seeds AS (
  SELECT v.label, v.id FROM graph_vertices v
  WHERE EXISTS (SELECT 1 FROM graph_keys k WHERE k.id = v.id AND (k.label IS NULL OR k.label = v.label))
)
SELECT DISTINCT s.label AS origin_label, s.id AS origin_id, n.*
FROM seeds s JOIN graph_edges e ON e.dst_label = s.label AND e.dst_id = s.id
JOIN graph_vertices n ON n.label = e.src_label AND n.id = e.src_id
WHERE n.label = 'PATENT'
