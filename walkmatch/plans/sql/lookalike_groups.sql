WITH linked AS (
    SELECT *, 1e0 - abs(stored_value - lag(stored_value) OVER (ORDER BY stored_value, id)) AS score
    FROM baseline
), chained AS (
    SELECT *, count(*) FILTER ((isfinite(score) AND score > 0.999e0) IS NOT TRUE)
        OVER (ORDER BY stored_value, id) AS chain
    FROM linked
)
SELECT id, min(id) OVER chain AS group_id, count(*) OVER chain AS group_size,
    count(DISTINCT valuable) OVER chain = 2 AS mixed
FROM chained WINDOW chain AS (PARTITION BY chain)
