-- uses: topic_snapshots
SELECT time, sum(cash) / nullif(sum(total_value), 0) AS cash_ratio
FROM (
    SELECT date_trunc('minute', happened) AS time, instance, market_type, avg(cash) AS cash, avg(total_value) AS total_value
    FROM topic_snapshots WHERE happened IS NOT NULL GROUP BY ALL
)
GROUP BY time
