clean AS (
  SELECT id,
         string_split(date, '-')[1] AS year,
         string_split(date, '-')[2] AS month,
         string_split(date, '-')[3] AS day,
         title, abstract
  FROM patent
  WHERE type = 'utility' AND title IS NOT NULL AND abstract IS NOT NULL
    AND len(string_split(date, '-')) >= 3
    AND string_split(date, '-')[1] > '2007'
)
