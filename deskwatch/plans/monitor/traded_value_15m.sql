-- uses: topic_trades
SELECT time_bucket(INTERVAL 15 MINUTE, happened) AS time, instance,
       sum(value) AS value
FROM topic_trades
WHERE happened IS NOT NULL
GROUP BY ALL
