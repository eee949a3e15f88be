WITH holders AS (
    SELECT stored_value AS value, min(id) AS id FROM baseline WHERE isfinite(value) GROUP BY value
), nearest AS (
    SELECT o.id, if(below.id IS NULL OR above.value - stored_value < stored_value - below.value,
                    above, below) AS holder
    FROM (FROM observed WHERE isfinite(stored_value)) o
    ASOF LEFT JOIN holders below ON stored_value >= below.value
    ASOF LEFT JOIN holders above ON stored_value <= above.value
)
SELECT id, holder.id AS match_id, 1e0 - abs(holder.value - stored_value) AS score,
    (score > 0.999e0) IS TRUE AS matched
FROM observed LEFT JOIN nearest USING (id)
