WITH {{clean_rows}}
SELECT id, year, month, day,
       list_filter(regexp_extract_all(lower(title || ' ' || abstract), '[a-z]+'),
                   lambda w: NOT list_contains({{stop_words}}, w)) AS words
FROM clean
