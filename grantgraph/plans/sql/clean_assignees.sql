SELECT id, coalesce(organization, name_first || ' ' || name_last) AS assignee FROM assignee
