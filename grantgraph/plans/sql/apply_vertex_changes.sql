WITH RECURSIVE ev AS (
  SELECT *, row_number() OVER (PARTITION BY label, id ORDER BY changed_at, change_id) AS rn
  FROM vertex_changes WHERE label IS NOT NULL AND id IS NOT NULL
),
keys AS (SELECT DISTINCT label, id FROM ev),
fold(label, id, step, present, year, month, day, num_claims, assignee) AS (
  SELECT k.label, k.id, 0, v.id IS NOT NULL, v.year, v.month, v.day, v.num_claims, v.assignee
  FROM keys k LEFT JOIN graph_vertices v USING (label, id)
  UNION ALL
  SELECT f.label, f.id, f.step + 1,
    CASE e.action WHEN 'add' THEN true WHEN 'delete' THEN false ELSE f.present END,
    CASE WHEN e.action = 'add' AND NOT f.present THEN e.year
         WHEN e.action = 'update' AND f.present THEN coalesce(e.year, f.year)
         WHEN e.action = 'drop' AND f.present AND list_contains(e.props, 'year') THEN NULL
         ELSE f.year END,
    CASE WHEN e.action = 'add' AND NOT f.present THEN e.month
         WHEN e.action = 'update' AND f.present THEN coalesce(e.month, f.month)
         WHEN e.action = 'drop' AND f.present AND list_contains(e.props, 'month') THEN NULL
         ELSE f.month END,
    CASE WHEN e.action = 'add' AND NOT f.present THEN e.day
         WHEN e.action = 'update' AND f.present THEN coalesce(e.day, f.day)
         WHEN e.action = 'drop' AND f.present AND list_contains(e.props, 'day') THEN NULL
         ELSE f.day END,
    CASE WHEN e.action = 'add' AND NOT f.present THEN e.num_claims
         WHEN e.action = 'update' AND f.present THEN coalesce(e.num_claims, f.num_claims)
         WHEN e.action = 'drop' AND f.present AND list_contains(e.props, 'num_claims') THEN NULL
         ELSE f.num_claims END,
    CASE WHEN e.action = 'add' AND NOT f.present THEN e.assignee
         WHEN e.action = 'update' AND f.present THEN coalesce(e.assignee, f.assignee)
         WHEN e.action = 'drop' AND f.present AND list_contains(e.props, 'assignee') THEN NULL
         ELSE f.assignee END
  FROM fold f JOIN ev e ON e.label = f.label AND e.id = f.id AND e.rn = f.step + 1
),
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label, id ORDER BY step DESC) AS r FROM fold) WHERE r = 1
)
SELECT v.* FROM graph_vertices v
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.label = v.label AND k.id = v.id)
UNION ALL
SELECT label, id, year, month, day, num_claims, assignee FROM final WHERE present
