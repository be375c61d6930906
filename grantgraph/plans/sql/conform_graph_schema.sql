SELECT label, id,
  CASE WHEN label = 'PATENT' THEN year END AS year,
  CASE WHEN label = 'PATENT' THEN month END AS month,
  CASE WHEN label = 'PATENT' THEN day END AS day,
  CAST(NULL AS INTEGER) AS num_claims,
  CASE WHEN label = 'ASSIGNEE' THEN assignee END AS assignee
FROM graph_vertices
