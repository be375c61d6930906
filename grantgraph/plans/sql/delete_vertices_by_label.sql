SELECT * FROM graph_edges WHERE src_label IS DISTINCT FROM 'ASSIGNEE' AND dst_label IS DISTINCT FROM 'ASSIGNEE'
