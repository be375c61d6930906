SELECT * FROM (
  SELECT id, filename,
    CASE WHEN type IS NULL OR type <> 'utility' THEN 'type'
         WHEN abstract IS NULL THEN 'no_abstract'
         WHEN title IS NULL THEN 'no_title'
         WHEN date IS NULL THEN 'no_date'
         WHEN len(string_split(date, '-')) < 3 THEN 'short_date'
         WHEN NOT (string_split(date, '-')[1] > '2007') THEN 'before_cutoff'
    END AS reason
  FROM patent
) WHERE reason IS NOT NULL
