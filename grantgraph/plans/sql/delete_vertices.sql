SELECT * FROM graph_vertices v
WHERE NOT EXISTS (SELECT 1 FROM vertex_changes c
  WHERE c.action = 'delete' AND c.label = v.label AND c.id = v.id)
