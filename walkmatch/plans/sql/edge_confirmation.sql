WITH seen AS (SELECT DISTINCT src, dst FROM edges),
known AS (SELECT DISTINCT from_id, to_id FROM baseline_actions),
backed AS (
    SELECT src, dst, count(*) AS support
    FROM seen JOIN matches a ON a.id = src JOIN matches b ON b.id = dst
    SEMI JOIN known ON from_id = a.match_id AND to_id = b.match_id
    GROUP BY ALL
)
SELECT src, dst, coalesce(support, 0) AS support,
    EXISTS (FROM known WHERE from_id = src AND to_id = dst) AS same_ids
FROM seen LEFT JOIN backed USING (src, dst)
