WITH dated AS (SELECT id, year FROM graph_vertices WHERE label = 'PATENT' AND year IS NOT NULL),
lag AS (
  SELECT s.year, s.year - d.year AS lag
  FROM graph_edges e JOIN dated s ON s.id = e.src_id JOIN dated d ON d.id = e.dst_id
  WHERE e.label = 'CITES' AND e.src_label = 'PATENT' AND e.dst_label = 'PATENT'
)
SELECT year, count(*) AS citations, avg(lag) AS mean_lag, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag < 0) AS forward
FROM lag GROUP BY year
