WITH {{clean_rows}}
SELECT l.patent_id, l.assignee_id, coalesce(a.organization, a.name_first || ' ' || a.name_last) AS assignee
FROM patent_assignee l JOIN clean c ON c.id = l.patent_id JOIN assignee a ON a.id = l.assignee_id
