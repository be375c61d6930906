WITH RECURSIVE p AS (
  SELECT DISTINCT src_label, src_id, dst_label, dst_id, label FROM graph_pairs q
  WHERE EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = q.src_label AND v.id = q.src_id)
    AND EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = q.dst_label AND v.id = q.dst_id)
),
adj AS (
  SELECT src_label AS ul, src_id AS ui, dst_label AS vl, dst_id AS vi, label FROM graph_edges
  UNION SELECT dst_label, dst_id, src_label, src_id, label FROM graph_edges
),
bfs(src_label, src_id, dst_label, dst_id, plabel, vl, vi, d) AS (
  SELECT src_label, src_id, dst_label, dst_id, label, dst_label, dst_id, 0 FROM p
  UNION
  SELECT b.src_label, b.src_id, b.dst_label, b.dst_id, b.plabel, a.vl, a.vi, b.d + 1
  FROM bfs b JOIN adj a ON a.ul = b.vl AND a.ui = b.vi AND (b.plabel IS NULL OR a.label = b.plabel)
  WHERE b.d < 4
),
dist AS (
  SELECT src_label, src_id, dst_label, dst_id, plabel, vl, vi, min(d) AS d FROM bfs GROUP BY ALL
),
walk(src_label, src_id, dst_label, dst_id, plabel, cl, ci, d, path) AS (
  SELECT t.src_label, t.src_id, t.dst_label, t.dst_id, t.plabel, t.vl, t.vi, t.d,
         [{'label': t.vl, 'id': t.vi}]
  FROM dist t WHERE t.vl = t.src_label AND t.vi = t.src_id
  UNION
  SELECT w.src_label, w.src_id, w.dst_label, w.dst_id, w.plabel, a.vl, a.vi, n.d,
         list_append(w.path, {'label': a.vl, 'id': a.vi})
  FROM walk w JOIN adj a ON a.ul = w.cl AND a.ui = w.ci AND (w.plabel IS NULL OR a.label = w.plabel)
  JOIN dist n ON n.src_label = w.src_label AND n.src_id = w.src_id AND n.dst_label = w.dst_label
    AND n.dst_id = w.dst_id AND n.plabel IS NOT DISTINCT FROM w.plabel AND n.vl = a.vl AND n.vi = a.vi
  WHERE n.d = w.d - 1
)
SELECT DISTINCT src_label, src_id, dst_label, dst_id, plabel AS label,
       CAST(len(path) - 1 AS INTEGER) AS hops, path
FROM walk WHERE d = 0
