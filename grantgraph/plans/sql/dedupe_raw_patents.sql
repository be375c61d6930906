WITH p AS (SELECT *, row_number() OVER () AS pos FROM patent),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY filename DESC, pos DESC) AS rn FROM p)
SELECT id, type, number, country, date, abstract, title, kind, num_claims, filename, withdrawn
FROM r WHERE rn = 1
