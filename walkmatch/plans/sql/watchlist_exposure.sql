SELECT b.id, (SELECT count(*) FROM matches m WHERE m.match_id = b.id AND m.valuable) AS lookalikes,
    count(event_id) AS hits, count(DISTINCT run_id) AS runs, min(visited_at) AS first_hit_at
FROM baseline b LEFT JOIN logged e ON e.match_id = b.id AND outcome = 'success'
WHERE b.valuable GROUP BY b.id
