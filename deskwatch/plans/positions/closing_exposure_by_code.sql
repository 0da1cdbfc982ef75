-- uses: first_positions reports
SELECT ds, market_type, code, count(*) AS holders,
       coalesce(sum(market_value) FILTER (market_value > 0), 0) AS long_value,
       coalesce(sum(market_value) FILTER (market_value < 0), 0) AS short_value,
       max(abs(market_value)) / sum(abs(market_value)) AS top_share
FROM first_positions
SEMI JOIN (
    SELECT * FROM reports WHERE happened IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ds, instance, market_type ORDER BY happened DESC, src_partition DESC, src_offset DESC) = 1
) USING (src_partition, src_offset)
WHERE isfinite(market_value) AND market_value <> 0
GROUP BY ALL
