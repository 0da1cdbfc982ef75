-- uses: topic_trades
SELECT src_partition, src_offset,
       trading_day AS ds, instance, market_type, happened AS event_time, logged AS log_time,
       order_ref, code, direction, value, price, volume
FROM topic_trades
