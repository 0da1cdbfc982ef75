WITH RECURSIVE sets AS (
    SELECT doc_id,
           list_distinct([
               array_to_string(words[start:start + 2], ' ')
               FOR start IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
           ]) AS shingles
    FROM (
        SELECT doc_id,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents
    )
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS origin, other.doc_id AS target
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY origin, target, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links USING (origin)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
