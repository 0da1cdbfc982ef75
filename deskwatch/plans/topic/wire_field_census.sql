-- uses: wire_steps topic_headers
SELECT stream, field::INT AS field_number, wire::INT AS wire_type,
       CASE WHEN field = 1 THEN 0
            WHEN field IN (2, 3) THEN 2
            WHEN stream <> 'trade' AND field IN (4, 5) THEN 0
            WHEN stream = 'account_snapshot' AND field BETWEEN 11 AND 19 THEN 1
            WHEN stream = 'elixir_instrument' AND field IN (11, 12) THEN 2
            WHEN stream = 'trade' AND field IN (5, 6) THEN 0
            WHEN stream = 'trade' AND field IN (4, 11, 12, 13, 14) THEN 2
            WHEN stream = 'trade' AND field IN (15, 16, 17) THEN 1 END IS NOT DISTINCT FROM wire AS declared,
       count(DISTINCT (src_partition, src_offset)) AS messages, count(*) AS occurrences
FROM wire_steps JOIN topic_headers USING (src_partition, src_offset)
WHERE log = 'topic' AND part = 'value' AND field IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
