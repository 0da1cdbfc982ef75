-- uses: topic_positions topic_reports
SELECT instance, market_type, code, happened AS as_of,
       target_position, real_position, market_value, target_market_value, server_position
FROM topic_positions
SEMI JOIN (
    SELECT * FROM topic_reports WHERE happened IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instance, market_type ORDER BY happened DESC, src_partition DESC, src_offset DESC) = 1
) USING (src_partition, src_offset)
QUALIFY row_number() OVER (PARTITION BY instance, market_type, code ORDER BY row_pos) = 1
