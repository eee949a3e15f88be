SELECT id, coalesce(ids, []) AS neighbors, len(neighbors) AS out_degree
FROM graph_ids LEFT JOIN targets ON src = id
