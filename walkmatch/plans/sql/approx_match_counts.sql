SELECT id, count(match_id) AS estimate FROM observed LEFT JOIN matches USING (id) GROUP BY id
