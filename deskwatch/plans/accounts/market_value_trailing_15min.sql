-- uses: snapshots
SELECT DISTINCT ON (happened, instance) happened AS time, instance,
       count(*) OVER frame AS snapshots, avg(market_value) OVER frame AS avg_market_value
FROM snapshots
WHERE happened IS NOT NULL AND isfinite(market_value)
WINDOW frame AS (PARTITION BY instance ORDER BY happened RANGE INTERVAL 899 SECOND PRECEDING)
