WITH pairs AS (
    SELECT src, dst, count(*) AS edges,
        (SELECT count(*) FROM logged WHERE id = src AND next_id = dst) AS actual
    FROM edges GROUP BY src, dst
), shares AS (
    SELECT *, sum(actual) OVER source * edges / sum(edges) OVER source AS expected
    FROM pairs WINDOW source AS (PARTITION BY src)
)
SELECT src AS id, sum(actual)::BIGINT AS hops, count(*) AS targets,
    count(*) FILTER (actual = 0) AS unused_targets,
    sum(pow(actual - expected, 2) / expected) AS chi_square
FROM shares WHERE expected > 0 GROUP BY src
