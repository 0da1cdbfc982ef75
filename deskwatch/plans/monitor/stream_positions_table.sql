-- uses: topic_positions
SELECT src_partition, src_offset, row_pos,
       trading_day AS ds, instance, market_type, happened AS event_time, logged AS log_time,
       code, target_position, real_position, market_value, target_market_value, server_position
FROM topic_positions
