WITH k AS (
  SELECT trim(regexp_replace(regexp_replace(lower(organization), '[,.]', '', 'g'), '\s+', ' ', 'g')) AS name_key,
         id, organization
  FROM assignee WHERE organization IS NOT NULL
)
SELECT name_key, count(DISTINCT id) AS ids, count(DISTINCT organization) AS spellings
FROM k GROUP BY name_key HAVING count(DISTINCT id) >= 2
