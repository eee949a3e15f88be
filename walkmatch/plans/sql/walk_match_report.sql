WITH RECURSIVE picks AS (
    SELECT walker, id
    FROM range(100) walkers(walker)
    JOIN (SELECT id, row_number() OVER (ORDER BY id) - 1 AS n FROM observed)
        ON n = ('0x' || md5(concat_ws(':', '42:seed', walker, 0))[:15])::BIGINT
               % (SELECT count(*) FROM observed)
), starts AS (
    SELECT coalesce(ids[1 + ('0x' || md5(concat_ws(':', '42:entry', walker, id))[:15])::BIGINT
                            % len(ids)], id) AS id
    FROM picks LEFT JOIN targets ON src = id
), walk(step, id, match_id, outcome, next_id, stop_reason) AS (
    SELECT -1, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, id, NULL::VARCHAR
    FROM starts
    UNION
    SELECT step, id, match_id, outcome, if(outcome = 'failure', NULL, target),
        CASE WHEN outcome = 'failure' THEN 'halt' WHEN target IS NULL THEN 'sink'
             WHEN step = 2 * (SELECT count(*) FROM observed) THEN 'cap' END
    FROM (SELECT step, id,
              1 + ('0x' || md5(concat_ws(':', '42:match', step, id))[:15])::BIGINT % len(c.ids)
                  AS pick,
              c.ids[pick] AS match_id,
              CASE WHEN pick IS NULL THEN 'no_match' WHEN NOT c.valuable THEN 'not_valuable'
                   WHEN c.flags[pick] THEN 'success' ELSE 'failure' END AS outcome,
              t.ids[1 + ('0x' || md5(concat_ws(':', '42:hop', step, id))[:15])::BIGINT
                        % len(t.ids)] AS target
          FROM (SELECT step + 1 AS step, next_id AS id FROM walk WHERE stop_reason IS NULL)
          LEFT JOIN candidates c USING (id) LEFT JOIN targets t ON src = id)
)
SELECT count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'failure') AS failures
FROM walk
