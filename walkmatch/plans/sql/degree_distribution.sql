SELECT snapshot, direction, degree, count(*) AS vertices,
    count(*) FILTER (valuable) AS valuable_vertices
FROM (SELECT snapshot, valuable, 'out' AS direction, out_degree AS degree FROM graphs
      UNION ALL SELECT snapshot, valuable, 'in', in_degree FROM graphs)
GROUP BY ALL
