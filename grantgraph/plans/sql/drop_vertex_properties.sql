WITH d AS (
  SELECT label, id, unnest(props) AS p FROM vertex_changes
  WHERE action = 'drop' AND label IS NOT NULL AND id IS NOT NULL
),
f AS (
  SELECT label, id, bool_or(p = 'year') AS dy, bool_or(p = 'month') AS dm, bool_or(p = 'day') AS dd,
         bool_or(p = 'num_claims') AS dn, bool_or(p = 'assignee') AS da
  FROM d GROUP BY label, id
)
SELECT v.label, v.id,
  CASE WHEN f.dy THEN NULL ELSE v.year END AS year,
  CASE WHEN f.dm THEN NULL ELSE v.month END AS month,
  CASE WHEN f.dd THEN NULL ELSE v.day END AS day,
  CASE WHEN f.dn THEN NULL ELSE v.num_claims END AS num_claims,
  CASE WHEN f.da THEN NULL ELSE v.assignee END AS assignee
FROM graph_vertices v LEFT JOIN f USING (label, id)
