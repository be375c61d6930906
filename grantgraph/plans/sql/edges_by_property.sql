SELECT * FROM graph_edges WHERE share = 50
