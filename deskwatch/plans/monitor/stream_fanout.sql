-- uses: topic_snapshots topic_trades topic_positions
SELECT table_name, happened::DATE AS event_date, instance, count(*) AS row_count,
       sum(amount) FILTER (isfinite(amount)) AS amount
FROM (
    SELECT 'snapshots' AS table_name, happened, instance, total_value AS amount FROM topic_snapshots
    UNION ALL SELECT 'trades', happened, instance, value FROM topic_trades
    UNION ALL SELECT 'positions', happened, instance, market_value FROM topic_positions
)
GROUP BY ALL
