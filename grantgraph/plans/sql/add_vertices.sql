WITH a AS (
  SELECT * FROM vertex_changes WHERE action = 'add' AND label IS NOT NULL AND id IS NOT NULL
),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label, id ORDER BY change_id) AS rn FROM a) WHERE rn = 1
)
SELECT label, id, year, month, day, num_claims, assignee FROM graph_vertices
UNION ALL
SELECT label, id, year, month, day, num_claims, assignee FROM first f
WHERE NOT EXISTS (SELECT 1 FROM graph_vertices v WHERE v.label = f.label AND v.id = f.id)
