WITH u AS (SELECT * FROM vertex_changes WHERE action = 'update' AND label IS NOT NULL AND id IS NOT NULL),
l AS (
  SELECT label, id,
    arg_max(year, change_id) FILTER (WHERE year IS NOT NULL) AS year,
    arg_max(month, change_id) FILTER (WHERE month IS NOT NULL) AS month,
    arg_max(day, change_id) FILTER (WHERE day IS NOT NULL) AS day,
    arg_max(num_claims, change_id) FILTER (WHERE num_claims IS NOT NULL) AS num_claims,
    arg_max(assignee, change_id) FILTER (WHERE assignee IS NOT NULL) AS assignee
  FROM u GROUP BY label, id
)
SELECT v.label, v.id, coalesce(l.year, v.year) AS year, coalesce(l.month, v.month) AS month,
       coalesce(l.day, v.day) AS day, coalesce(l.num_claims, v.num_claims) AS num_claims,
       coalesce(l.assignee, v.assignee) AS assignee
FROM graph_vertices v LEFT JOIN l USING (label, id)
