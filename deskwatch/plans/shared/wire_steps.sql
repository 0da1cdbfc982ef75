-- Walks the bytes of every key, value and matrix row one field at a time, in hexadecimal.
WITH RECURSIVE logs AS (
    SELECT 'topic' AS log, * FROM envelopes UNION SELECT 'replay', * FROM envelope_replays
), walk AS (
    SELECT log, src_partition, src_offset, unnest(['key', 'value']) AS part, 0 AS row_id, 0 AS step,
           unnest([hex(key), hex(value)]) AS rest, []::HUGEINT[] AS open_groups, false AS top_level,
           NULL::HUGEINT AS field, NULL::HUGEINT AS wire, NULL::HUGEINT AS number, '' AS content, false AS broken
    FROM logs
    UNION ALL
    SELECT log, src_partition, src_offset, part, row_id, step + 1,
           substr(body, skipped + size + 1),
           CASE wire WHEN 3 THEN open_groups || [field] WHEN 4 THEN open_groups[:-2] ELSE open_groups END,
           len(open_groups) = 0, field, wire, number, substr(body, skipped + 1, size),
           (field > 0 AND wire <= 5 AND skipped + size <= length(body) AND (wire NOT IN (0, 2) OR skipped > 0)
            AND (wire <> 4 OR open_groups[-1] = field)) IS NOT TRUE
    FROM (
        SELECT *, tag // 8 AS field, tag % 8 AS wire,
               CASE WHEN tag % 8 IN (0, 2) THEN length(number_hex) ELSE 0 END AS skipped,
               (2 * CASE tag % 8 WHEN 1 THEN 8 WHEN 5 THEN 4 WHEN 2 THEN least(number, 1 << 29) ELSE 0 END)::BIGINT AS size
        FROM (
            SELECT *, numbers[1] AS tag, numbers[2] AS number
            FROM (
                SELECT *, [list_sum([(('0x' || h[2 * i + 1:2 * i + 2])::INT & 127)::HUGEINT << (7 * i)
                                     FOR i IN range(length(h) // 2)]) FOR h IN [tag_hex, number_hex]] AS numbers
                FROM (
                    SELECT log, src_partition, src_offset, step, open_groups,
                           CASE WHEN descend THEN 'row' ELSE part END AS part,
                           CASE WHEN descend THEN step ELSE row_id END AS row_id,
                           CASE WHEN descend THEN content ELSE rest END AS ahead,
                           regexp_extract(ahead, '^([89A-F].){0,4}[0-7].') AS tag_hex,
                           substr(ahead, length(tag_hex) + 1) AS body,
                           regexp_extract(body, '^([89A-F].){0,9}[0-7].') AS number_hex
                    FROM (SELECT *, unnest([false, true]) AS descend FROM walk WHERE NOT broken) previous
                    WHERE ahead <> ''
                      AND (NOT descend OR (previous.part = 'value' AND top_level AND field = 12 AND wire = 2))
                )
            )
        )
    )
)
SELECT log, src_partition, src_offset, part, row_id, step,
       CASE WHEN top_level THEN field END AS field, wire,
       broken OR rest IS NULL OR (rest = '' AND len(open_groups) > 0) AS broken,
       ((number + (1::HUGEINT << 63)) % (1::HUGEINT << 64) - (1::HUGEINT << 63))::BIGINT AS whole,
       CASE WHEN wire = 2 THEN try(decode(unhex(content))) END AS text,
       CASE WHEN wire = 5 AND length(content) = 8
            THEN unhex(array_to_string(list_reverse(regexp_extract_all(content, '..')), ''))::BIT::FLOAT END AS single,
       CASE WHEN length(content) % 16 = 0 THEN [
           unhex(array_to_string(list_reverse(regexp_extract_all(bits, '..')), ''))::BIT::DOUBLE
           FOR bits IN regexp_extract_all(content, '.{16}')
       ] END AS reals
FROM walk
