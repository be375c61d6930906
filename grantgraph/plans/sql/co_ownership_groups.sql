WITH RECURSIVE owned AS (
  SELECT DISTINCT e.src_id AS patent, e.dst_id AS owner FROM graph_edges e
  JOIN graph_vertices p ON p.label = e.src_label AND p.id = e.src_id
  JOIN graph_vertices o ON o.label = e.dst_label AND o.id = e.dst_id
  WHERE e.label = 'EDGE' AND e.src_label = 'PATENT' AND e.dst_label = 'ASSIGNEE'
),
tied AS (SELECT DISTINCT a.owner AS a, b.owner AS b FROM owned a JOIN owned b USING (patent) WHERE a.owner <> b.owner),
reach(id, other) AS (
  SELECT id, id FROM graph_vertices WHERE label = 'ASSIGNEE'
  UNION SELECT r.id, t.b FROM reach r JOIN tied t ON t.a = r.other
),
grouped AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id),
sizes AS (
  SELECT group_id, count(DISTINCT id) AS owners, count(DISTINCT patent) AS patents
  FROM grouped LEFT JOIN owned ON owner = id GROUP BY group_id
)
SELECT id, group_id, owners, patents FROM grouped JOIN sizes USING (group_id)
