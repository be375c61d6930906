WITH owned AS (
  SELECT DISTINCT dst_id AS id, src_id AS patent FROM graph_edges
  WHERE label = 'EDGE' AND src_label = 'PATENT' AND dst_label = 'ASSIGNEE'
),
cited AS (
  SELECT dst_id AS patent, count(*) AS c FROM graph_edges
  WHERE label = 'CITES' AND dst_label = 'PATENT' GROUP BY dst_id
),
per_owner AS (
  SELECT o.id, count(*) AS patents, coalesce(sum(c.c), 0) AS citations
  FROM owned o LEFT JOIN cited c USING (patent) GROUP BY o.id
)
SELECT v.label, v.id, coalesce(p.patents, 0) AS patents, CAST(coalesce(p.citations, 0) AS BIGINT) AS citations
FROM graph_vertices v LEFT JOIN per_owner p USING (id)
WHERE v.label = 'ASSIGNEE'
