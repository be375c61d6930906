WITH r AS (
  SELECT filename,
         CAST(try_strptime('20' || regexp_extract(filename, '^ipg(\d{6})', 1), '%Y%m%d') AS DATE) AS file_date,
         CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS grant_date
  FROM patent
)
SELECT filename, file_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', grant_date, file_date) > 7) AS late_rows,
       CAST(max(date_diff('day', grant_date, file_date)) AS INTEGER) AS max_lag_days
FROM r GROUP BY filename, file_date
