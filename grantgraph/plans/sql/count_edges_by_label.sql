SELECT label, count(*) AS count FROM graph_edges GROUP BY ROLLUP (label)
