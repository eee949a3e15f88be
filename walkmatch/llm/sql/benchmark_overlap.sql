WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i : i + 12], ' ')
                FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM split
    WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i : i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word
          FROM passages JOIN windows USING (size, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
