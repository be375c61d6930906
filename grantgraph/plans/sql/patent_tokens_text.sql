WITH {{clean_rows}}
SELECT id,
       '[' || array_to_string(list_filter(regexp_extract_all(lower(title || ' ' || abstract), '[a-z]+'),
                   lambda w: NOT list_contains({{stop_words}}, w)), ' ') || ']' AS words_text
FROM clean
