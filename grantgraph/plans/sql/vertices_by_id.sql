SELECT * FROM graph_vertices v WHERE v.id IN (SELECT id FROM graph_keys)
