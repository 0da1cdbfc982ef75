WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, words[place:place + 9] AS passage
    FROM (
        SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
        FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
    )
), stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[start:start + width - 1] FOR start IN range(1, len(words) + 1)]) AS passage
    FROM texts, (SELECT DISTINCT len(passage) AS width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + len(passage))) AS word
        FROM stretches JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
