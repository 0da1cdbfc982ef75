-- uses: trades
SELECT *, bought - sold AS net, sum(bought - sold) OVER (PARTITION BY ds, instance ORDER BY time) AS running_net
FROM (
    SELECT ds, instance, time_bucket(INTERVAL 15 MINUTE, happened) AS time,
           sum(CASE WHEN side = 'buy' THEN value ELSE 0 END) AS bought,
           sum(CASE WHEN side = 'sell' THEN value ELSE 0 END) AS sold,
           sum(CASE WHEN side IN ('buy', 'sell') THEN 0 ELSE value END) AS other
    FROM (SELECT *, lower(trim(direction, ' ')) AS side FROM trades)
    WHERE happened IS NOT NULL AND isfinite(value) GROUP BY ALL
)
