-- uses: topic_positions
SELECT time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
       avg(real_position) AS real_position, avg(target_position) AS target_position
FROM topic_positions
WHERE happened IS NOT NULL
GROUP BY ALL
