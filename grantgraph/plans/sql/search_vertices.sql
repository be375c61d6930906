SELECT * FROM graph_vertices WHERE label = 'PATENT' AND year = 2012 AND month = 6
