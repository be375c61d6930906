WITH u AS (SELECT * FROM edge_changes WHERE action = 'update'),
h AS (
  SELECT e.src_label, e.src_id, e.dst_label, e.dst_id, e.label, e.edge_id, u.change_id, u.share, u.since_year
  FROM graph_edges e JOIN u
    ON e.src_label = u.src_label AND e.src_id = u.src_id AND e.dst_label = u.dst_label AND e.dst_id = u.dst_id
   AND (u.label IS NULL OR u.label = e.label) AND (u.edge_id IS NULL OR u.edge_id = e.edge_id)
),
l AS (
  SELECT src_label, src_id, dst_label, dst_id, label, edge_id,
    arg_max(share, change_id) FILTER (WHERE share IS NOT NULL) AS share,
    arg_max(since_year, change_id) FILTER (WHERE since_year IS NOT NULL) AS since_year
  FROM h GROUP BY src_label, src_id, dst_label, dst_id, label, edge_id
)
SELECT e.src_label, e.src_id, e.dst_label, e.dst_id, e.label, e.edge_id,
       coalesce(l.share, e.share) AS share, coalesce(l.since_year, e.since_year) AS since_year
FROM graph_edges e LEFT JOIN l USING (src_label, src_id, dst_label, dst_id, label, edge_id)
