WITH records AS (
    SELECT * EXCLUDE (seq)
        REPLACE (coalesce(current_depth, 1) AS current_depth, valuable IS TRUE AS valuable)
    FROM (SELECT 'baseline' AS snapshot, * FROM baseline_nodes
          UNION ALL SELECT 'observed', * FROM observed_nodes)
), repeated AS (
    SELECT snapshot, id FROM records GROUP BY ALL HAVING count(*) > 1
), conflicting AS (
    SELECT snapshot, id FROM (SELECT DISTINCT * FROM records) GROUP BY ALL HAVING count(*) > 1
)
SELECT side AS snapshot,
    (SELECT count(*) FROM records WHERE snapshot = side) AS n_nodes,
    (SELECT count(*) FROM all_edges WHERE snapshot = side) AS n_edges,
    (SELECT count(*) FROM all_vertices WHERE snapshot = side) AS n_vertices,
    (SELECT count(*) FROM repeated WHERE snapshot = side) AS repeated_ids,
    (SELECT count(*) FROM conflicting WHERE snapshot = side) AS conflicting_ids,
    (SELECT count(*) FROM all_vertices
     WHERE snapshot = side AND isfinite(stored_value) IS NOT TRUE) AS unusable_values,
    (SELECT count(*) FROM graphs WHERE snapshot = side AND implicit) AS undeclared_ids,
    (SELECT count(*) FROM all_edges WHERE snapshot = side AND src = dst) AS self_loops,
    EXISTS (FROM records WHERE snapshot = side) AS valid
FROM (VALUES ('baseline'), ('observed')) sides(side)
