-- uses: json_rows
SELECT DISTINCT src_partition, src_offset, row_pos,
       trading_day AS ds, instance, market_type, happened AS event_time, logged AS log_time, code,
       data[list_position("columns", 'target_position')] AS target_position,
       data[list_position("columns", 'real_position')] AS real_position,
       data[list_position("columns", 'market_value')] AS market_value,
       data[list_position("columns", 'target_market_value')] AS target_market_value,
       data[list_position("columns", 'server_position')] AS server_position
FROM json_rows
WHERE parsed
