WITH holders AS (
    SELECT if(snapshot = 'baseline', 'observed', 'baseline') AS seen_from,
        stored_value AS value, min(id) AS id
    FROM all_vertices WHERE isfinite(value) GROUP BY ALL
), nearest AS (
    SELECT snapshot, v.id,
        if(below.id IS NULL OR above.value - stored_value < stored_value - below.value,
           above.id, below.id) AS partner
    FROM (FROM all_vertices WHERE isfinite(stored_value)) v
    ASOF LEFT JOIN holders below ON snapshot = below.seen_from AND stored_value >= below.value
    ASOF LEFT JOIN holders above ON snapshot = above.seen_from AND stored_value <= above.value
)
SELECT id, match_id, score, id != match_id AS renumbered
FROM (SELECT id, partner AS match_id FROM nearest WHERE snapshot = 'observed'
      INTERSECT SELECT partner, id FROM nearest WHERE snapshot = 'baseline')
JOIN matches USING (id, match_id)
