-- uses: snapshots
SELECT ds, instance, market_type, date_trunc('minute', happened) AS time,
       last(daily_pnl ORDER BY happened, src_partition, src_offset) AS close
FROM snapshots
WHERE happened IS NOT NULL AND isfinite(daily_pnl)
GROUP BY ALL
