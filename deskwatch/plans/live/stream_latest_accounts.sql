-- uses: topic_snapshots
SELECT instance, market_type, happened AS as_of, src_partition, src_offset,
       total_value, cash, frozen_cash, daily_pnl, market_value, margin
FROM topic_snapshots
WHERE happened IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance, market_type ORDER BY happened DESC, src_partition DESC, src_offset DESC) = 1
