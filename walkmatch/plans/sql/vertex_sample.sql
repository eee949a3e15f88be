WITH ids AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS n, count(*) OVER () AS size
             FROM observed)
SELECT w.n AS walker, v.id
FROM ids w
JOIN ids v ON v.n = ('0x' || md5(concat_ws(':', '42:seed', w.n, 0))[:15])::BIGINT % w.size
