SELECT event_id, e.id, match_id,
    if(isfinite(o.stored_value) AND isfinite(b.stored_value),
       1e0 - abs(b.stored_value - o.stored_value), NULL) AS score,
    (score > 0.999e0) IS TRUE AS supported
FROM logged e LEFT JOIN observed o ON o.id = e.id LEFT JOIN baseline b ON b.id = match_id
WHERE match_id IS NOT NULL
