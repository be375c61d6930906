SELECT 'duplicate_vertex' AS "check", coalesce(sum(n), 0) AS violations
FROM (SELECT count(*) AS n FROM graph_vertices GROUP BY label, id HAVING count(*) > 1)
UNION ALL
SELECT 'null_key', (SELECT count(*) FROM graph_vertices WHERE label IS NULL OR id IS NULL)
  + (SELECT count(*) FROM graph_edges WHERE src_label IS NULL OR src_id IS NULL OR dst_label IS NULL
       OR dst_id IS NULL OR label IS NULL OR edge_id IS NULL)
UNION ALL
SELECT 'dangling_edge', count(*) FROM graph_edges e
WHERE NOT EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = e.src_label AND v.id = e.src_id)
   OR NOT EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = e.dst_label AND v.id = e.dst_id)
UNION ALL
SELECT 'duplicate_edge', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM graph_edges GROUP BY src_label, src_id, dst_label, dst_id, label, edge_id HAVING count(*) > 1)
UNION ALL
SELECT 'edge_id_gap', count(*) FROM (
  SELECT count(*) AS n, min(edge_id) AS lo, max(edge_id) AS hi, count(DISTINCT edge_id) AS k
  FROM graph_edges WHERE edge_id IS NOT NULL GROUP BY src_label, src_id, dst_label, dst_id, label
) WHERE lo <> 1 OR hi <> n OR k <> n
