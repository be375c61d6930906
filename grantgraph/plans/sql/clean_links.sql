WITH {{clean_rows}}
SELECT l.patent_id, l.assignee_id FROM patent_assignee l JOIN clean c ON c.id = l.patent_id
