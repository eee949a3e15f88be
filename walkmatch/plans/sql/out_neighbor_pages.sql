SELECT src AS id, page, ids[page * 256 + 1 : page * 256 + 256] AS neighbors, len(ids) AS out_degree
FROM (SELECT *, unnest(range((len(ids) + 255) // 256)) AS page FROM targets)
UNION ALL
SELECT id, 0, [], 0 FROM graph_ids ANTI JOIN targets ON src = id
