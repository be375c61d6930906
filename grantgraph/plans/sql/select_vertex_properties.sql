SELECT label, id, year, num_claims FROM graph_vertices
