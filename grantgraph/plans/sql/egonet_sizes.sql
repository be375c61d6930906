WITH RECURSIVE seeds AS (
  SELECT v.label, v.id FROM graph_vertices v
  WHERE EXISTS (SELECT 1 FROM graph_keys k WHERE k.id = v.id AND (k.label IS NULL OR k.label = v.label))
),
adj AS (
  SELECT src_label AS ul, src_id AS ui, dst_label AS vl, dst_id AS vi FROM graph_edges
  UNION SELECT dst_label, dst_id, src_label, src_id FROM graph_edges
),
walk(sl, si, label, id, dist) AS (
  SELECT label, id, label, id, 0 FROM seeds
  UNION
  SELECT w.sl, w.si, a.vl, a.vi, w.dist + 1 FROM walk w JOIN adj a ON a.ul = w.label AND a.ui = w.id WHERE w.dist < 2
),
near AS (SELECT DISTINCT w.sl, w.si, w.label, w.id FROM walk w JOIN graph_vertices v USING (label, id)),
vc AS (SELECT sl, si, count(*) AS vertices FROM near GROUP BY 1, 2),
ec AS (
  SELECT a.sl, a.si, count(*) AS edges
  FROM graph_edges e JOIN near a ON a.label = e.src_label AND a.id = e.src_id
  JOIN near b ON b.sl = a.sl AND b.si = a.si AND b.label = e.dst_label AND b.id = e.dst_id
  GROUP BY 1, 2
)
SELECT vc.sl AS label, vc.si AS id, vc.vertices, coalesce(ec.edges, 0) AS edges
FROM vc LEFT JOIN ec USING (sl, si)
