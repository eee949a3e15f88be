SELECT id, count(walker_id) AS walkers, walkers > 0 AS active
FROM graph_ids LEFT JOIN walk_starts USING (id) GROUP BY id
