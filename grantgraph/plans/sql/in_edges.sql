WITH seeds AS (
  SELECT v.label, v.id FROM graph_vertices v
  WHERE EXISTS (SELECT 1 FROM graph_keys k WHERE k.id = v.id AND (k.label IS NULL OR k.label = v.label))
)
SELECT * FROM graph_edges e
WHERE e.label IN ('EDGE', 'LICENSED_TO')
  AND EXISTS (SELECT 1 FROM seeds s WHERE s.label = e.dst_label AND s.id = e.dst_id)
