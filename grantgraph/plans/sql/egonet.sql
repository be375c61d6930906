WITH RECURSIVE seeds AS (
  SELECT v.label, v.id FROM graph_vertices v
  WHERE EXISTS (SELECT 1 FROM graph_keys k WHERE k.id = v.id AND (k.label IS NULL OR k.label = v.label))
),
adj AS (
  SELECT src_label AS ul, src_id AS ui, dst_label AS vl, dst_id AS vi FROM graph_edges
  UNION SELECT dst_label, dst_id, src_label, src_id FROM graph_edges
),
walk(label, id, dist) AS (
  SELECT label, id, 0 FROM seeds
  UNION
  SELECT a.vl, a.vi, w.dist + 1 FROM walk w JOIN adj a ON a.ul = w.label AND a.ui = w.id WHERE w.dist < 2
),
near AS (SELECT label, id, CAST(min(dist) AS INTEGER) AS dist FROM walk GROUP BY 1, 2)
SELECT v.*, near.dist FROM graph_vertices v JOIN near USING (label, id)
