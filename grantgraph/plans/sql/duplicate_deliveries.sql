WITH copies AS (
  SELECT id, filename, count(*) AS copies
  FROM patent
  GROUP BY id, type, number, country, date, abstract, title, kind, num_claims, filename, withdrawn
),
first AS (SELECT id, min(filename) AS first FROM patent GROUP BY id)
SELECT c.filename, sum(c.copies) AS rows, sum(c.copies - 1) AS repeats,
       count(*) FILTER (WHERE c.filename > f.first) AS corrections
FROM copies c LEFT JOIN first f ON c.id IS NOT DISTINCT FROM f.id
GROUP BY c.filename
