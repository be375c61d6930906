WITH n AS (
  SELECT string_split(date, '-')[1] AS year,
         CASE WHEN regexp_full_match(num_claims, '[0-9]{1,9}') THEN CAST(num_claims AS INT) END AS n
  FROM patent
  WHERE type = 'utility' AND title IS NOT NULL AND abstract IS NOT NULL
    AND len(string_split(date, '-')) >= 3 AND string_split(date, '-')[1] > '2007'
)
SELECT year, count(n) AS count, avg(n) AS mean, quantile_cont(n, 0.25) AS q1,
       quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3
FROM n GROUP BY year
