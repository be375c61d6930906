WITH {{clean_rows}}
SELECT id, year, month, day FROM clean WHERE TRY_CAST(year AS INTEGER) BETWEEN 2008 AND 2017
