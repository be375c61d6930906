WITH {{clean_rows}}
SELECT id, year, month, day FROM clean
