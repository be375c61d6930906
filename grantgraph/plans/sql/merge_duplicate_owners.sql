WITH named AS (
  SELECT v.id, trim(regexp_replace(regexp_replace(lower(organization), '[,.]', '', 'g'), '\s+', ' ', 'g')) AS name
  FROM graph_vertices v JOIN assignee a ON a.id = v.id WHERE v.label = 'ASSIGNEE'
),
kept AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept_id FROM named WHERE name <> '')
SELECT e.src_label, coalesce(s.kept_id, e.src_id) AS src_id, e.dst_label, coalesce(d.kept_id, e.dst_id) AS dst_id, e.label,
       row_number() OVER (
         PARTITION BY e.src_label, coalesce(s.kept_id, e.src_id), e.dst_label, coalesce(d.kept_id, e.dst_id), e.label
         ORDER BY e.src_id, e.dst_id, e.edge_id
       ) AS edge_id,
       share, since_year
FROM graph_edges e
LEFT JOIN kept s ON e.src_label = 'ASSIGNEE' AND s.id = e.src_id
LEFT JOIN kept d ON e.dst_label = 'ASSIGNEE' AND d.id = e.dst_id
