-- uses: topic_snapshots
SELECT time_bucket(INTERVAL 1 MINUTE, happened) AS time, time + INTERVAL 1 MINUTE AS window_end, instance, market_type,
       avg(cash) AS cash, avg(total_value) AS total_value
FROM topic_snapshots
WHERE happened IS NOT NULL
GROUP BY ALL
