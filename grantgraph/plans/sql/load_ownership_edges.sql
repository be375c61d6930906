WITH e AS (
  SELECT l.patent_id AS src_id, l.assignee_id AS dst_id FROM patent_assignee l
  WHERE l.patent_id IS NOT NULL AND l.assignee_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = 'PATENT' AND v.id = l.patent_id)
    AND EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = 'ASSIGNEE' AND v.id = l.assignee_id)
)
SELECT 'PATENT' AS src_label, src_id, 'ASSIGNEE' AS dst_label, dst_id, 'EDGE' AS label,
       CAST(row_number() OVER (PARTITION BY src_id, dst_id) AS BIGINT) AS edge_id
FROM e
