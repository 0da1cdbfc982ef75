-- uses: trades
SELECT instance, market_type, min(happened) AS first_time, max(happened) AS last_time, count(*) AS trades,
       count(DISTINCT code) AS codes, coalesce(sum(value) FILTER (isfinite(value)), 0) AS value
FROM (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY instance, market_type ORDER BY happened) AS burst
    FROM (
        SELECT *, epoch(happened) - epoch(lag(happened) OVER (PARTITION BY instance, market_type ORDER BY happened)) AS pause
        FROM trades WHERE happened IS NOT NULL
    )
)
GROUP BY instance, market_type, burst
