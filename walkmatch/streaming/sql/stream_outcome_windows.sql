SELECT time_bucket(INTERVAL 1 HOUR, visited_at) AS hour_start,
    count(*) FILTER (outcome = 'no_match') AS no_match,
    count(*) FILTER (outcome = 'not_valuable') AS not_valuable,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'failure') AS failures,
    count(*) FILTER (arrived_at > visited_at + INTERVAL 10 MINUTE) AS late
FROM logged WHERE visited_at IS NOT NULL GROUP BY hour_start
