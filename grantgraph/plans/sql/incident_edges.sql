WITH seeds AS (
  SELECT v.label, v.id FROM graph_vertices v
  WHERE EXISTS (SELECT 1 FROM graph_keys k WHERE k.id = v.id AND (k.label IS NULL OR k.label = v.label))
)
SELECT s.label AS origin_label, s.id AS origin_id, e.*
FROM seeds s JOIN graph_edges e
  ON (e.src_label = s.label AND e.src_id = s.id) OR (e.dst_label = s.label AND e.dst_id = s.id)
