SELECT run_id, id, count(DISTINCT step) AS visits, max(step) + 1 AS hop,
    first(next_id ORDER BY step DESC, event_id) AS next_id,
    bool_or(step = 0 OR next_id IS NOT NULL) AS forwarded
FROM visit_log GROUP BY run_id, id
