-- uses: trades
SELECT time, market_type, (row_number() OVER (board ORDER BY value DESC, code))::INT AS place, code, value, instances,
       value / sum(value) OVER board AS share
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, happened) AS time, market_type, code, sum(value) AS value,
           count(DISTINCT instance) AS instances
    FROM trades WHERE happened IS NOT NULL AND isfinite(value) AND value > 0 AND code <> '' GROUP BY ALL
)
WINDOW board AS (PARTITION BY time, market_type)
QUALIFY place <= 5
