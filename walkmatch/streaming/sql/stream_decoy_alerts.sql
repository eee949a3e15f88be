WITH scored AS (
    SELECT DISTINCT change_id, c.id, changed_at, b.id AS match_id, b.valuable,
        1e0 - abs(b.stored_value - c.stored_value) AS score
    FROM node_changes c
    JOIN baseline b ON b.stored_value BETWEEN c.stored_value - 0.002 AND c.stored_value + 0.002
    WHERE op = 'upsert' AND c.valuable AND isfinite(score) AND score > 0.999e0
)
SELECT change_id, id, changed_at, count(*) AS n_matches, max(score) AS best_score
FROM scored GROUP BY ALL HAVING NOT bool_or(valuable)
