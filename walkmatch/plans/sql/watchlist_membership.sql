SELECT id, valuable, id IN (SELECT id FROM watch_nodes) AS id_listed,
    id IN (SELECT id FROM listed) AS member
FROM baseline
