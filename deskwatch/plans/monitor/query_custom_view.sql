-- uses: topic_snapshots topic_trades
SELECT time, instance, market_type, snapshots, margin, frozen_cash, traded_value
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, happened) AS time, time_bucket(INTERVAL 15 MINUTE, happened) AS quarter,
           instance, market_type, count(*) AS snapshots, avg(margin) AS margin, avg(frozen_cash) AS frozen_cash
    FROM topic_snapshots WHERE happened IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT time_bucket(INTERVAL 15 MINUTE, happened) AS quarter, instance, sum(value) AS traded_value
    FROM topic_trades GROUP BY ALL
) USING (quarter, instance)
