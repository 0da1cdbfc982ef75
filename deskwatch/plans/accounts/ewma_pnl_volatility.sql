-- uses: minute_closes
SELECT *, sqrt(list_reduce(
           list(pnl_change * pnl_change) OVER (PARTITION BY ds, instance, market_type ORDER BY time),
           lambda variance, square: 0.94 * variance + 0.06 * square
       )) AS volatility
FROM (
    SELECT ds, instance, market_type, time,
           close - lag(close) OVER (PARTITION BY ds, instance, market_type ORDER BY time) AS pnl_change
    FROM minute_closes QUALIFY pnl_change IS NOT NULL
)
