WITH fresh AS (
    SELECT o.id, b.id AS match_id, 1e0 - abs(b.stored_value - o.stored_value) AS score
    FROM changed_vertices o
    JOIN baseline b ON b.stored_value BETWEEN o.stored_value - 0.002 AND o.stored_value + 0.002
    WHERE isfinite(score) AND score > 0.999e0
)
SELECT id, match_id,
    CASE WHEN m.score IS NULL THEN 'added' WHEN f.score IS NULL THEN 'removed' ELSE 'rescored' END
        AS change,
    m.score AS old_score, f.score AS new_score
FROM matches m FULL JOIN fresh f USING (id, match_id)
WHERE m.score IS DISTINCT FROM f.score
