WITH {{clean_rows}}
SELECT coalesce(a.organization, a.name_first || ' ' || a.name_last) AS assignee, c.year, count(*) AS count
FROM patent_assignee l JOIN clean c ON c.id = l.patent_id JOIN assignee a ON a.id = l.assignee_id
GROUP BY 1, 2
