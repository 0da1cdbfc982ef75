-- uses: snapshots trades
SELECT instance, market_type, count(*) AS samples, rate, 1 - sum((y - rate * x) ** 2) / nullif(sum(y * y), 0) AS fit
FROM (
    SELECT *, sum(x * y) OVER account / sum(x * x) OVER account AS rate
    FROM (
        SELECT instance, market_type, commission AS y,
               sum(value) OVER (PARTITION BY ds, instance, market_type ORDER BY happened) AS x
        FROM (
            SELECT * FROM snapshots WHERE isfinite(commission)
            UNION BY NAME SELECT * FROM trades WHERE isfinite(value) AND value > 0
        )
        WHERE happened IS NOT NULL
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW account AS (PARTITION BY instance, market_type)
)
GROUP BY instance, market_type, rate
