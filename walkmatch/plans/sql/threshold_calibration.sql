WITH pairs AS (
    SELECT holdout, o.stored_value AS value, 1e0 - abs(b.stored_value - o.stored_value) AS score
    FROM node_labels JOIN observed o USING (id) JOIN baseline b ON b.id = origin_id
    WHERE isfinite(o.stored_value) AND isfinite(b.stored_value)
), cutoffs AS (
    SELECT target_percent, scores[(len(scores) * target_percent + 99) // 100] AS cutoff
    FROM (SELECT unnest([80, 90, 95]) AS target_percent, list(score ORDER BY score DESC) AS scores
          FROM pairs WHERE NOT holdout)
)
SELECT *, (SELECT count(*) FROM pairs WHERE holdout) AS holdout_pairs,
    (SELECT count(*) FROM pairs WHERE holdout AND score >= cutoff) AS holdout_kept,
    (SELECT count(*) FROM pairs JOIN baseline ON 1e0 - abs(stored_value - value) >= cutoff
     WHERE holdout AND isfinite(stored_value)) AS holdout_candidates
FROM cutoffs
