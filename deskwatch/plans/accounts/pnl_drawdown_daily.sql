-- uses: snapshots
SELECT ds, instance, market_type, peak_pnl - daily_pnl AS max_drawdown, peak_pnl,
       min(happened) OVER (PARTITION BY ds, instance, market_type, peak_pnl) AS peak_time, happened AS trough_time
FROM (
    SELECT *, max(daily_pnl) OVER (
        PARTITION BY ds, instance, market_type ORDER BY happened, src_partition, src_offset) AS peak_pnl
    FROM snapshots WHERE happened IS NOT NULL AND isfinite(daily_pnl)
)
QUALIFY row_number() OVER (
    PARTITION BY ds, instance, market_type ORDER BY max_drawdown DESC, happened, src_partition, src_offset) = 1
