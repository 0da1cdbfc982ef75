-- uses: topic_trades
SELECT time_bucket(INTERVAL 15 MINUTE, happened) AS time, instance, count(*) AS trades, sum(value) AS value
FROM topic_trades
WHERE src_time BETWEEN happened - INTERVAL 10 MINUTE AND happened + INTERVAL 10 MINUTE
GROUP BY ALL
