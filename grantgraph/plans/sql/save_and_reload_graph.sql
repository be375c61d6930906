SELECT * FROM graph_vertices
