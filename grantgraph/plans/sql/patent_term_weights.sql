WITH p AS (SELECT *, row_number() OVER () AS pos FROM patent),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY filename DESC, pos DESC) AS rn FROM p)
  WHERE rn = 1
),
docs AS (
  SELECT id, list_filter(regexp_extract_all(lower(title || ' ' || abstract), '[a-z]+'),
                         lambda w: NOT list_contains({{stop_words}}, w)) AS words
  FROM latest
  WHERE type = 'utility' AND title IS NOT NULL AND abstract IS NOT NULL
    AND len(string_split(date, '-')) >= 3 AND string_split(date, '-')[1] > '2007'
),
tf AS (SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(words) AS term FROM docs) GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM docs)
SELECT tf.id, tf.term, tf.tf, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (term) CROSS JOIN n
