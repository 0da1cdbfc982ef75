-- uses: snapshots
SELECT *, lag(time) OVER account AS previous_time, cash - lag(cash) OVER account AS cash_change
FROM (
    SELECT date_trunc('minute', happened) AS time, instance, market_type, avg(cash) AS cash
    FROM snapshots WHERE happened IS NOT NULL AND isfinite(cash) GROUP BY ALL
)
WINDOW account AS (PARTITION BY instance, market_type ORDER BY time)
