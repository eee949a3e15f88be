SELECT src, dst, count(*) FILTER (snapshot = 'baseline') AS baseline_edges,
    count(*) FILTER (snapshot = 'observed') AS observed_edges,
    CASE WHEN baseline_edges = 0 THEN 'added' WHEN observed_edges = 0 THEN 'removed'
         ELSE 'reweighted' END AS change
FROM all_edges GROUP BY src, dst HAVING baseline_edges != observed_edges
