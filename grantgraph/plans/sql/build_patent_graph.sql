WITH {{clean_rows}},
pv AS (SELECT DISTINCT id FROM clean WHERE TRY_CAST(year AS INTEGER) BETWEEN 2008 AND 2017),
links AS (
  SELECT l.patent_id, l.assignee_id FROM patent_assignee l JOIN clean c ON c.id = l.patent_id
  WHERE l.assignee_id IS NOT NULL
    AND l.patent_id IN (SELECT id FROM pv) AND l.assignee_id IN (SELECT id FROM assignee)
)
SELECT 'PATENT' AS src_label, patent_id AS src_id, 'ASSIGNEE' AS dst_label, assignee_id AS dst_id,
       'EDGE' AS label, CAST(row_number() OVER (PARTITION BY patent_id, assignee_id) AS BIGINT) AS edge_id
FROM links
