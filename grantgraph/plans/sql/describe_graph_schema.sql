SELECT 'vertex' AS kind, label, 'year' AS property, 'int' AS type, count(year) AS count FROM graph_vertices GROUP BY label
UNION ALL SELECT 'vertex', label, 'month', 'int', count(month) FROM graph_vertices GROUP BY label
UNION ALL SELECT 'vertex', label, 'day', 'int', count(day) FROM graph_vertices GROUP BY label
UNION ALL SELECT 'vertex', label, 'num_claims', 'int', count(num_claims) FROM graph_vertices GROUP BY label
UNION ALL SELECT 'vertex', label, 'assignee', 'string', count(assignee) FROM graph_vertices GROUP BY label
UNION ALL SELECT 'edge', label, 'share', 'int', count(share) FROM graph_edges GROUP BY label
UNION ALL SELECT 'edge', label, 'since_year', 'int', count(since_year) FROM graph_edges GROUP BY label
