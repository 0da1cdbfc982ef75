-- uses: reports
SELECT src_partition, src_offset,
       trading_day AS ds, instance, market_type, happened AS event_time, logged AS log_time,
       (generate_subscripts("columns", 1) - 1)::INT AS column_pos, unnest("columns") AS column_name
FROM reports
