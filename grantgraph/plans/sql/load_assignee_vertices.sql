SELECT 'ASSIGNEE' AS label, id, coalesce(organization, name_first || ' ' || name_last) AS assignee
FROM assignee WHERE id IS NOT NULL
