-- uses: topic_snapshots
SELECT time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
       avg(daily_pnl) AS daily_pnl, avg(total_value) AS total_value, sum(total_value) AS sum_total_value
FROM topic_snapshots
WHERE happened IS NOT NULL
GROUP BY ALL
