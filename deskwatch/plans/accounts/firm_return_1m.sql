-- uses: snapshots
SELECT time, count(*) AS accounts, sum(pnl) AS daily_pnl, sum(worth) AS total_value,
       sum(pnl) / nullif(sum(worth), 0) AS return_ratio, first(instance ORDER BY instance_pnl, instance) AS worst_instance
FROM (
    SELECT *, sum(pnl) OVER (PARTITION BY time, instance) AS instance_pnl
    FROM (
        SELECT date_trunc('minute', happened) AS time, instance, market_type,
               avg(daily_pnl) AS pnl, avg(total_value) AS worth
        FROM snapshots
        WHERE happened IS NOT NULL AND instance IS NOT NULL AND isfinite(daily_pnl) AND isfinite(total_value)
        GROUP BY ALL
    )
)
GROUP BY time
