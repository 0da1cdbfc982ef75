-- uses: topic_trades
SELECT DISTINCT ds, instance, market_type, trade_id, event_time, log_time, order_ref, code, direction, "offset",
       value, price, volume
FROM topic_trades
WHERE decoded
