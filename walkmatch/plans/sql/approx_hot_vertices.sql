SELECT id, count(*) AS estimate FROM logged
GROUP BY id HAVING estimate >= 0.0015e0 * (SELECT count(*) FROM logged)
