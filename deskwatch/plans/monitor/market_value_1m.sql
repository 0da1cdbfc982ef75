-- uses: topic_positions
SELECT time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
       sum(market_value) AS market_value
FROM topic_positions
WHERE happened IS NOT NULL
GROUP BY ALL
