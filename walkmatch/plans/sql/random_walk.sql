WITH RECURSIVE walk(step, id, next_id, stop_reason) AS (
    SELECT -1, NULL::BIGINT, id, NULL::VARCHAR FROM walk_starts WHERE id IS NOT NULL
    UNION
    SELECT step, id,
        if(reason IS NULL OR reason = 'cap',
           ids[1 + ('0x' || md5(concat_ws(':', '42:hop', step, id))[:15])::BIGINT % len(ids)],
           NULL),
        reason
    FROM (SELECT *,
              CASE WHEN ids IS NULL THEN 'sink'
                   WHEN step = 8 THEN 'cap' END AS reason
          FROM (SELECT step + 1 AS step, next_id AS id FROM walk WHERE stop_reason IS NULL)
          LEFT JOIN targets ON src = id)
)
SELECT * FROM walk WHERE step >= 0
