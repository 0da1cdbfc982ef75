-- uses: wire_steps
-- The topic and its distinct replays, with their decoded keys.
SELECT *
FROM (SELECT 'topic' AS log, * FROM envelopes UNION SELECT 'replay', * FROM envelope_replays)
LEFT JOIN (
    SELECT log, src_partition, src_offset,
           coalesce(arg_max(text, step) FILTER (field = 1 AND wire = 2), '') AS stream,
           coalesce(arg_max(text, step) FILTER (field = 2 AND wire = 2), '') AS pan
    FROM wire_steps
    WHERE part = 'key'
    GROUP BY ALL
    HAVING bool_or(broken OR (field IN (1, 2) AND wire = 2 AND text IS NULL)) IS NOT TRUE
) USING (log, src_partition, src_offset)
