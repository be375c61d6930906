SELECT * FROM graph_edges WHERE label = 'LICENSED_TO' AND since_year = 2010
