-- uses: snapshots trades
SELECT t.src_partition, t.src_offset, t.instance, t.market_type, t.happened AS time, t.value,
       s.happened AS snapshot_time, cash, total_value, margin
FROM (SELECT DISTINCT * FROM trades WHERE happened IS NOT NULL) t
ASOF LEFT JOIN (
    SELECT * FROM snapshots WHERE happened IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instance, market_type, happened ORDER BY src_partition DESC, src_offset DESC) = 1
) s ON t.instance = s.instance AND t.market_type = s.market_type AND t.happened >= s.happened
