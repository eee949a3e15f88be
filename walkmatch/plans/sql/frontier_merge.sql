SELECT run_id, step, id, count(DISTINCT walker_id) AS walkers FROM visit_log GROUP BY ALL
