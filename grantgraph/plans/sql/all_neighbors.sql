WITH seeds AS (
  SELECT v.label, v.id FROM graph_vertices v
  WHERE EXISTS (SELECT 1 FROM graph_keys k WHERE k.id = v.id AND (k.label IS NULL OR k.label = v.label))
),
nk AS (
  SELECT s.label AS origin_label, s.id AS origin_id, e.dst_label AS label, e.dst_id AS id
  FROM seeds s JOIN graph_edges e ON e.src_label = s.label AND e.src_id = s.id
  UNION
  SELECT s.label, s.id, e.src_label, e.src_id
  FROM seeds s JOIN graph_edges e ON e.dst_label = s.label AND e.dst_id = s.id
)
SELECT nk.origin_label, nk.origin_id, n.* FROM nk JOIN graph_vertices n ON n.label = nk.label AND n.id = nk.id
