WITH RECURSIVE p AS (
  SELECT DISTINCT src_label, src_id, dst_label, dst_id, label FROM graph_pairs q
  WHERE EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = q.src_label AND v.id = q.src_id)
    AND EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = q.dst_label AND v.id = q.dst_id)
),
adj AS (
  SELECT src_label AS ul, src_id AS ui, dst_label AS vl, dst_id AS vi, label FROM graph_edges
  UNION SELECT dst_label, dst_id, src_label, src_id, label FROM graph_edges
),
walk(src_label, src_id, dst_label, dst_id, plabel, cl, ci, path, hops) AS (
  SELECT src_label, src_id, dst_label, dst_id, label, src_label, src_id,
         [{'label': src_label, 'id': src_id}], 0 FROM p
  UNION
  SELECT w.src_label, w.src_id, w.dst_label, w.dst_id, w.plabel, a.vl, a.vi,
         list_append(w.path, {'label': a.vl, 'id': a.vi}), w.hops + 1
  FROM walk w JOIN adj a ON a.ul = w.cl AND a.ui = w.ci AND (w.plabel IS NULL OR a.label = w.plabel)
  WHERE w.hops < 3 AND NOT (w.cl = w.dst_label AND w.ci = w.dst_id)
    AND NOT list_contains(w.path, {'label': a.vl, 'id': a.vi})
)
SELECT DISTINCT src_label, src_id, dst_label, dst_id, plabel AS label, CAST(hops AS INTEGER) AS hops, path
FROM walk WHERE cl = dst_label AND ci = dst_id
