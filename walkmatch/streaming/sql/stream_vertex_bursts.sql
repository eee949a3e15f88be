WITH gaps AS (
    SELECT *, visited_at > lag(visited_at) OVER (PARTITION BY id ORDER BY visited_at)
                           + INTERVAL 10 MINUTE AS opens
    FROM logged WHERE visited_at IS NOT NULL AND id IN (SELECT id FROM observed WHERE valuable)
)
SELECT id, min(visited_at) AS first_at, max(visited_at) AS last_at, count(*) AS events,
    count(DISTINCT run_id) AS runs
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY visited_at) AS burst
      FROM gaps)
GROUP BY id, burst
