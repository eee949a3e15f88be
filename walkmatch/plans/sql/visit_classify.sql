SELECT *, outcome = 'failure' AS halt
FROM (SELECT DISTINCT event_id, id, match_id,
          CASE WHEN match_id IS NULL THEN 'no_match'
               WHEN id NOT IN (SELECT id FROM observed WHERE valuable) THEN 'not_valuable'
               WHEN match_id IN (SELECT id FROM listed) THEN 'success'
               ELSE 'failure' END AS outcome
      FROM visit_log)
