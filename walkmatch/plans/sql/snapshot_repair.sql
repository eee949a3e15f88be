WITH actions AS (
    SELECT 'baseline' AS snapshot, * FROM baseline_actions
    UNION ALL SELECT 'observed', * FROM observed_actions
), ends AS (
    SELECT snapshot, seq, side, end_id, node.id, node.children, node.props,
        coalesce(node.current_depth, 1) AS current_depth, node.prop_value_range, node.max_depth,
        node.max_branching_factor, node.max_properties, node.stored_value,
        node.valuable IS TRUE AS valuable
    FROM (SELECT snapshot, seq, 0 AS side, from_id AS end_id, from_node AS node FROM actions
          UNION ALL SELECT snapshot, seq, 1, to_id, to_node FROM actions)
), votes AS (
    SELECT * EXCLUDE (seq, side, end_id), count(*) AS votes, min([seq, side]) AS first
    FROM ends ANTI JOIN all_vertices USING (snapshot, id)
    WHERE id = end_id
    GROUP BY ALL
), records AS (
    SELECT 'declared' AS source, * FROM all_vertices
    UNION ALL
    SELECT 'recovered', * EXCLUDE (votes, first) FROM votes
    QUALIFY row_number() OVER (PARTITION BY snapshot, id ORDER BY votes DESC, first) = 1
)
SELECT * FROM (
    SELECT e.snapshot, end_id AS id, coalesce(r.source, 'unknown') AS source,
        count(r.id) FILTER (
            (e.id, e.children, e.props, e.current_depth, e.prop_value_range, e.max_depth,
             e.max_branching_factor, e.max_properties, e.stored_value, e.valuable)
            IS DISTINCT FROM
            (r.id, r.children, r.props, r.current_depth, r.prop_value_range, r.max_depth,
             r.max_branching_factor, r.max_properties, r.stored_value, r.valuable)) AS rewritten,
        r.* EXCLUDE (source, snapshot, id)
    FROM ends e LEFT JOIN records r ON r.snapshot = e.snapshot AND r.id = end_id
    GROUP BY ALL
)
WHERE source != 'declared' OR rewritten > 0
