WITH {{clean_rows}},
owners AS (
  SELECT DISTINCT l.patent_id, coalesce(a.organization, a.name_first || ' ' || a.name_last) AS name
  FROM patent_assignee l JOIN clean c ON c.id = l.patent_id JOIN assignee a ON a.id = l.assignee_id
  WHERE coalesce(a.organization, a.name_first || ' ' || a.name_last) IS NOT NULL
)
SELECT x.name AS name_a, y.name AS name_b, count(*) AS patents
FROM owners x JOIN owners y ON x.patent_id = y.patent_id AND x.name < y.name
GROUP BY 1, 2
