WITH {{clean_rows}},
typed AS (
  SELECT id, TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month, TRY_CAST(day AS INTEGER) AS day
  FROM clean WHERE TRY_CAST(year AS INTEGER) BETWEEN 2008 AND 2017
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST,
                                                      day ASC NULLS FIRST) AS rn
  FROM typed
)
SELECT 'PATENT' AS label, id, year, month, day FROM ranked WHERE rn = 1
