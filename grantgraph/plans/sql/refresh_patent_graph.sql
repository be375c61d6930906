WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM patent)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY filename DESC, pos DESC) = 1
),
parts AS (
  SELECT id, num_claims, string_split(date, '-') AS p FROM latest
  WHERE type = 'utility' AND title IS NOT NULL AND abstract IS NOT NULL
),
new AS (
  SELECT 'PATENT' AS label, id,
         CASE WHEN regexp_full_match(p[1], '[0-9]{1,9}') THEN p[1]::INT END AS year,
         CASE WHEN regexp_full_match(p[2], '[0-9]{1,9}') THEN p[2]::INT END AS month,
         CASE WHEN regexp_full_match(p[3], '[0-9]{1,9}') THEN p[3]::INT END AS day,
         CASE WHEN regexp_full_match(num_claims, '[0-9]{1,9}') THEN num_claims::INT END AS num_claims,
         NULL AS assignee
  FROM parts WHERE len(p) >= 3 AND try_cast(p[1] AS INT) BETWEEN 2008 AND 2017
  UNION ALL
  SELECT 'ASSIGNEE', id, NULL, NULL, NULL, NULL, coalesce(organization, name_first || ' ' || name_last) FROM assignee
)
SELECT label, id, coalesce(n.year, v.year) AS year, coalesce(n.month, v.month) AS month, coalesce(n.day, v.day) AS day,
       coalesce(n.num_claims, v.num_claims) AS num_claims, coalesce(n.assignee, v.assignee) AS assignee
FROM graph_vertices v FULL JOIN new n USING (label, id)
