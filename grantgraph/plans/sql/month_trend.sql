WITH {{clean_rows}}
SELECT year || month AS year_month, count(*) AS count FROM clean GROUP BY year, month ORDER BY 1
