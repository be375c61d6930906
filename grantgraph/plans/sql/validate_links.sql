WITH {{clean_rows}}
SELECT * FROM (
  SELECT l.patent_id, l.assignee_id,
         CASE WHEN l.assignee_id IS NULL THEN 'no_owner'
              WHEN l.assignee_id NOT IN (SELECT id FROM assignee WHERE id IS NOT NULL) THEN 'unknown_owner'
              WHEN NOT EXISTS (SELECT 1 FROM patent p WHERE p.id = l.patent_id) THEN 'unknown_patent'
              WHEN NOT EXISTS (SELECT 1 FROM clean c WHERE c.id = l.patent_id) THEN 'rejected_patent'
              WHEN NOT EXISTS (SELECT 1 FROM clean c WHERE c.id = l.patent_id
                               AND TRY_CAST(c.year AS INT) BETWEEN 2008 AND 2017) THEN 'outside_years' END AS reason
  FROM patent_assignee l
) WHERE reason IS NOT NULL
