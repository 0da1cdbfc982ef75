-- uses: snapshots trades reports
SELECT ds, instance, market_type, max(open_value) AS open_value, max(close_value) AS close_value,
       max(daily_pnl) AS daily_pnl, max(commission) AS commission, coalesce(max(trades), 0) AS trades,
       coalesce(max(traded_value), 0) AS traded_value, max(open_codes) AS open_codes
FROM (
    SELECT ds, instance, market_type,
           first(total_value ORDER BY happened, src_partition, src_offset) AS open_value,
           last(total_value ORDER BY happened, src_partition, src_offset) AS close_value,
           last(daily_pnl ORDER BY happened, src_partition, src_offset) AS daily_pnl,
           last(commission ORDER BY happened, src_partition, src_offset) AS commission
    FROM snapshots WHERE happened IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT ds, instance, market_type, count(*) AS trades, sum(value) FILTER (isfinite(value)) AS traded_value
    FROM (SELECT DISTINCT * FROM trades) WHERE happened IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT ds, instance, market_type,
           list_unique([entry.code FOR entry IN coalesce("rows", [])
                        IF isfinite(entry.data[place]) AND entry.data[place] <> 0])::BIGINT AS open_codes
    FROM (SELECT *, list_position("columns", 'real_position') AS place FROM reports WHERE happened IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY ds, instance, market_type ORDER BY happened DESC, src_partition DESC, src_offset DESC) = 1
)
GROUP BY ALL
