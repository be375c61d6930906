SELECT * FROM graph_vertices WHERE year = 2015
