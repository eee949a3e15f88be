SELECT event_id, e.id, o.id IS NOT NULL AS declared, o.* EXCLUDE (id)
FROM logged e LEFT JOIN observed o ON o.id = e.id
