SELECT * FROM graph_vertices WHERE label IN ('ASSIGNEE')
