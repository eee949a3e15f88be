WITH fates AS (
    SELECT step,
        CASE WHEN outcome = 'failure' THEN 'failed'
             WHEN id NOT IN (SELECT src FROM edges) THEN 'stuck'
             WHEN next_id IS NULL THEN 'finished' ELSE 'lost' END AS fate
    FROM logged
    QUALIFY row_number() OVER (PARTITION BY run_id, walker_id ORDER BY step DESC, event_id) = 1
)
SELECT step, count(*) FILTER (fate = 'failed') AS failed, count(*) FILTER (fate = 'stuck') AS stuck,
    count(*) FILTER (fate = 'finished') AS finished, count(*) FILTER (fate = 'lost') AS lost,
    (SELECT count(*) FROM fates WHERE step > f.step) / (SELECT count(*) FROM fates)
        AS surviving_share
FROM fates f GROUP BY step
