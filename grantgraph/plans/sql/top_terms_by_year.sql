WITH {{clean_rows}},
words AS (
  SELECT year, unnest(list_filter(regexp_extract_all(lower(title || ' ' || abstract), '[a-z]+'),
                   lambda w: NOT list_contains({{stop_words}}, w))) AS term
  FROM clean
),
counts AS (SELECT year, term, count(*) AS count FROM words GROUP BY 1, 2),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY count DESC, term ASC) AS INTEGER) AS rank, term, count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
