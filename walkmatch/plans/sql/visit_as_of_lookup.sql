SELECT event_id, e.id,
    CASE WHEN op = 'upsert' THEN 'changed' WHEN op = 'delete' THEN 'deleted'
         WHEN o.id IS NULL THEN 'undeclared' ELSE 'snapshot' END AS state,
    change_id,
    CASE state WHEN 'changed' THEN c.stored_value WHEN 'snapshot' THEN o.stored_value END
        AS stored_value,
    CASE state WHEN 'changed' THEN c.valuable IS TRUE WHEN 'snapshot' THEN o.valuable END
        AS valuable
FROM logged e
LEFT JOIN observed o ON o.id = e.id
LEFT JOIN node_changes c ON c.id = e.id AND changed_at <= visited_at AND op IN ('upsert', 'delete')
WHERE visited_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, change_id DESC) = 1
