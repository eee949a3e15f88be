WITH steps AS (
    FROM logged
    QUALIFY row_number() OVER (PARTITION BY run_id, walker_id, step ORDER BY event_id) = 1
), hops AS (
    SELECT *, if(lead(step) OVER route = step + 1, lead(id) OVER route, NULL) AS reached
    FROM steps WINDOW route AS (PARTITION BY run_id, walker_id ORDER BY step)
)
SELECT run_id, walker_id, list(id ORDER BY step) AS path, max(step) AS last_step,
    greatest(last_step + 1, 0) - count(*) FILTER (step >= 0) AS lost_steps,
    count(*) - count(DISTINCT id) AS revisits, count(reached) - count(src) AS bad_hops
FROM hops LEFT JOIN (SELECT DISTINCT * FROM edges) ON src = id AND dst = reached
GROUP BY run_id, walker_id
