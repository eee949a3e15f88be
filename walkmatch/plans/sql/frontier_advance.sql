SELECT run_id, step + 1 AS step, next_id AS id, count(DISTINCT walker_id) AS walkers,
    count(DISTINCT v.id) AS sources
FROM visit_log v SEMI JOIN edges ON src = v.id AND dst = next_id
GROUP BY ALL
