SELECT * EXCLUDE (src_partition, src_offset), src_partition, src_offset, count(*) OVER trade AS versions
FROM (SELECT DISTINCT * FROM trade_records)
WHERE ds IS NOT NULL AND instance IS NOT NULL AND market_type IS NOT NULL AND trade_id <> ''
WINDOW trade AS (PARTITION BY ds, instance, market_type, trade_id)
QUALIFY row_number() OVER (trade ORDER BY log_time DESC NULLS LAST, src_partition DESC, src_offset DESC) = 1
