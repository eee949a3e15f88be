SELECT walker_id, id, coalesce(len(ids), 0) AS out_degree,
    coalesce(ids[1 + draw % len(ids)], id) AS next_id
FROM (SELECT *, ('0x' || md5(concat_ws(':', '42:entry', walker_id, id))[:15])::BIGINT AS draw
      FROM walk_starts WHERE id IS NOT NULL)
LEFT JOIN targets ON src = id
