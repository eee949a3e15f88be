WITH thresholds AS (
    SELECT unnest([0.9e0, 0.99e0, 0.999e0, 0.9999e0, 1e0]) AS threshold
), scores AS (
    SELECT o.id, 1e0 - abs(b.stored_value - o.stored_value) AS score
    FROM observed o
    JOIN baseline b ON b.stored_value BETWEEN o.stored_value - 0.11 AND o.stored_value + 0.11
    WHERE isfinite(score)
), counts AS (
    SELECT threshold, id, count(*) AS n FROM scores JOIN thresholds ON score > threshold
    GROUP BY ALL
)
SELECT threshold, coalesce(sum(n), 0)::BIGINT AS pairs,
    (SELECT count(*) FROM observed) - count(n) AS unmatched,
    count(*) FILTER (n = 1) AS single, count(*) FILTER (n > 1) AS ambiguous,
    coalesce(max(n), 0) AS max_matches
FROM thresholds LEFT JOIN counts USING (threshold) GROUP BY threshold
