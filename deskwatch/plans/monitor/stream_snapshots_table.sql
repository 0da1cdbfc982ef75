-- uses: topic_snapshots
SELECT src_partition, src_offset,
       trading_day AS ds, instance, market_type, happened AS event_time, logged AS log_time,
       total_value, cash, frozen_cash, daily_pnl, market_value, margin
FROM topic_snapshots
