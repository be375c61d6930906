WITH owned AS (
  SELECT DISTINCT src_id AS patent, dst_id AS owner FROM graph_edges
  WHERE label = 'EDGE' AND src_label = 'PATENT' AND dst_label = 'ASSIGNEE'
)
SELECT a.owner AS citing_owner, b.owner AS cited_owner, count(*) AS citations
FROM graph_edges c JOIN owned a ON a.patent = c.src_id JOIN owned b ON b.patent = c.dst_id
WHERE c.label = 'CITES' AND c.src_label = 'PATENT' AND c.dst_label = 'PATENT'
GROUP BY 1, 2
