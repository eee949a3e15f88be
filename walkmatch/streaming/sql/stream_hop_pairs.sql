SELECT d.event_id, d.id, d.next_id, a.event_id AS arrival_event_id,
    epoch_us(a.visited_at) - epoch_us(d.visited_at) AS hop_micros
FROM logged d
LEFT JOIN logged a
    ON a.run_id = d.run_id AND a.walker_id = d.walker_id AND a.step = d.step + 1
    AND a.id = d.next_id
    AND a.visited_at BETWEEN d.visited_at AND d.visited_at + INTERVAL 10 MINUTE
WHERE d.next_id IS NOT NULL AND d.visited_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY a.visited_at, a.event_id) = 1
