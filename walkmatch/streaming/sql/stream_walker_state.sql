WITH steps AS (
    FROM logged
    QUALIFY row_number() OVER (PARTITION BY run_id, walker_id, step ORDER BY event_id) = 1
), judged AS (
    SELECT *,
        min(step) FILTER (outcome = 'failure') OVER (PARTITION BY run_id, walker_id) AS failed_step,
        coalesce(step <= failed_step, true) AS counts
    FROM steps
)
SELECT run_id, walker_id, count(*) FILTER (counts) AS visits,
    count(*) FILTER (counts AND outcome = 'success') AS successes, failed_step,
    count(*) FILTER (NOT counts) AS void_steps, arg_max(id, step) FILTER (counts) AS last_id
FROM judged GROUP BY ALL
