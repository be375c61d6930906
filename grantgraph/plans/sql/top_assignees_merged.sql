WITH {{clean_rows}},
named AS (
  SELECT l.assignee_id, coalesce(a.organization, a.name_first || ' ' || a.name_last) AS assignee
  FROM patent_assignee l JOIN clean c ON c.id = l.patent_id JOIN assignee a ON a.id = l.assignee_id
),
keyed AS (
  SELECT trim(regexp_replace(regexp_replace(lower(assignee), '[,.]', '', 'g'), '\s+', ' ', 'g')) AS name_key,
         assignee_id, assignee
  FROM named WHERE assignee IS NOT NULL
),
counts AS (
  SELECT name_key, count(*) AS count, count(DISTINCT assignee_id) AS ids, count(DISTINCT assignee) AS spellings
  FROM keyed GROUP BY name_key
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, name_key) AS INTEGER) AS rank, name_key, count, ids, spellings
FROM counts ORDER BY count DESC, name_key LIMIT 10
