SELECT label, count(*) AS count FROM graph_vertices GROUP BY ROLLUP (label)
