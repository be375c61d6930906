WITH {{clean_rows}}
SELECT year, count(*) AS count FROM clean GROUP BY year ORDER BY year
