WITH a AS (
  SELECT * FROM edge_changes c
  WHERE action = 'add' AND src_label IS NOT NULL AND src_id IS NOT NULL AND dst_label IS NOT NULL
    AND dst_id IS NOT NULL AND label IS NOT NULL
    AND EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = c.src_label AND v.id = c.src_id)
    AND EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = c.dst_label AND v.id = c.dst_id)
),
m AS (
  SELECT src_label, src_id, dst_label, dst_id, label, max(edge_id) AS m FROM graph_edges GROUP BY ALL
)
SELECT src_label, src_id, dst_label, dst_id, label, edge_id, share, since_year FROM graph_edges
UNION ALL
SELECT a.src_label, a.src_id, a.dst_label, a.dst_id, a.label,
       CAST(coalesce(m.m, 0) + row_number() OVER (
         PARTITION BY a.src_label, a.src_id, a.dst_label, a.dst_id, a.label ORDER BY a.change_id) AS BIGINT),
       a.share, a.since_year
FROM a LEFT JOIN m USING (src_label, src_id, dst_label, dst_id, label)
