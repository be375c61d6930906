WITH h AS (
  SELECT e.src_label, e.src_id, e.dst_label, e.dst_id, e.label, e.edge_id, unnest(u.props) AS p
  FROM graph_edges e JOIN edge_changes u
    ON u.action = 'drop' AND e.src_label = u.src_label AND e.src_id = u.src_id
   AND e.dst_label = u.dst_label AND e.dst_id = u.dst_id
   AND (u.label IS NULL OR u.label = e.label) AND (u.edge_id IS NULL OR u.edge_id = e.edge_id)
),
f AS (
  SELECT src_label, src_id, dst_label, dst_id, label, edge_id,
         bool_or(p = 'share') AS ds, bool_or(p = 'since_year') AS dy
  FROM h GROUP BY src_label, src_id, dst_label, dst_id, label, edge_id
)
SELECT e.src_label, e.src_id, e.dst_label, e.dst_id, e.label, e.edge_id,
  CASE WHEN f.ds THEN NULL ELSE e.share END AS share,
  CASE WHEN f.dy THEN NULL ELSE e.since_year END AS since_year
FROM graph_edges e LEFT JOIN f USING (src_label, src_id, dst_label, dst_id, label, edge_id)
