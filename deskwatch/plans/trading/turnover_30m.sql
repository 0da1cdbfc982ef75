-- uses: snapshots trades
SELECT coalesce(t.time, c.time) AS time, coalesce(t.instance, c.instance) AS instance,
       coalesce(traded, 0) AS traded_value, capital, traded_value / nullif(capital, 0) AS turnover
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, happened) AS time, instance, sum(value) AS traded
    FROM trades WHERE happened IS NOT NULL AND isfinite(value) GROUP BY ALL
) t
FULL JOIN (
    SELECT time, instance, sum(worth) AS capital
    FROM (
        SELECT time_bucket(INTERVAL 30 MINUTE, happened) AS time, instance, market_type, avg(total_value) AS worth
        FROM snapshots WHERE happened IS NOT NULL AND isfinite(total_value) GROUP BY ALL
    )
    GROUP BY ALL
) c ON t.time = c.time AND t.instance IS NOT DISTINCT FROM c.instance
