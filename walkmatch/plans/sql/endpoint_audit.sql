WITH ends AS (
    SELECT seq, 'from' AS endpoint, from_id AS id, from_node AS node FROM observed_actions
    UNION ALL SELECT seq, 'to', to_id, to_node FROM observed_actions
)
SELECT seq, endpoint, e.id,
    CASE WHEN node.id IS NULL THEN 'missing_copy'
         WHEN node.id != e.id THEN 'wrong_id'
         WHEN o.id IS NULL THEN 'undeclared'
         WHEN o IS DISTINCT FROM struct_update(
             node, current_depth := coalesce(node.current_depth, 1),
             valuable := node.valuable IS TRUE) THEN 'stale_copy' END AS problem
FROM ends e LEFT JOIN observed o ON o.id = e.id
WHERE problem IS NOT NULL
