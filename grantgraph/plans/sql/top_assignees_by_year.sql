WITH {{clean_rows}},
counts AS (
  SELECT c.year, coalesce(a.organization, a.name_first || ' ' || a.name_last) AS assignee, count(*) AS count
  FROM patent_assignee l JOIN clean c ON c.id = l.patent_id JOIN assignee a ON a.id = l.assignee_id
  GROUP BY 1, 2
),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY count DESC, assignee ASC NULLS LAST) AS INTEGER) AS rank,
         assignee, count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
