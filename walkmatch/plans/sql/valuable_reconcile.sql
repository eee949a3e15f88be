SELECT id, count(match_id) AS n_matches, count(*) FILTER (match_valuable) AS n_valuable,
    (n_matches - n_valuable) / nullif(n_matches, 0) AS failure_chance,
    CASE WHEN n_matches = 0 THEN 'unmatched' WHEN n_valuable = n_matches THEN 'confirmed'
         WHEN n_valuable = 0 THEN 'refuted' ELSE 'ambiguous' END AS verdict
FROM observed o LEFT JOIN matches USING (id) WHERE o.valuable GROUP BY id
