-- uses: snapshots trades
SELECT t.src_partition, t.src_offset, t.instance, t.market_type, t.happened AS time,
       (epoch(s.happened) - epoch(t.happened))::INT AS delay_s, cash AS cash_after
FROM trades t
LEFT JOIN snapshots s ON t.instance = s.instance AND t.market_type = s.market_type
                     AND s.happened > t.happened AND s.happened <= t.happened + INTERVAL 60 SECOND
WHERE t.happened IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.src_partition, t.src_offset ORDER BY s.happened, s.src_partition, s.src_offset) = 1
