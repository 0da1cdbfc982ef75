-- uses: topic_trades wire_steps
SELECT src_partition, src_offset, widened.ds IS NOT NULL AS decoded, widened.* EXCLUDE (src_partition, src_offset)
FROM (SELECT src_partition, src_offset FROM topic_trades)
LEFT JOIN (
    SELECT * EXCLUDE (decoded, stream, src_time, trading_day, happened, logged)
    FROM topic_trades
    JOIN (
        SELECT src_partition, src_offset,
               coalesce(arg_max(whole, step) FILTER (field = 20 AND wire = 0), 0) AS sequence,
               coalesce(arg_max(single, step) FILTER (field = 21 AND wire = 5), 0) AS weight,
               coalesce(arg_max(text, step) FILTER (field = 31 AND wire = 2), '') AS build,
               coalesce(arg_max(text, step) FILTER (field = 40 AND wire = 2), '') AS note,
               coalesce(arg_max(reals[1], step) FILTER (field = 300 AND wire = 1), 0) AS fx_rate
        FROM wire_steps
        WHERE log = 'topic' AND part = 'value'
        GROUP BY ALL
        HAVING bool_or(field IN (31, 40) AND wire = 2 AND text IS NULL) IS NOT TRUE
    ) USING (src_partition, src_offset)
    WHERE decoded
) widened USING (src_partition, src_offset)
