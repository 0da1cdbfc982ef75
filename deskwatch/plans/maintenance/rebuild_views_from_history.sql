-- uses: snapshots trades positions
SELECT view_name, time, instance, detail, unnest(names) AS metric, unnest(amounts) AS value
FROM (
    SELECT 'cash_1m' AS view_name, time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
           market_type AS detail, ['cash', 'total_value'] AS names,
           [avg(cash), avg(total_value)] AS amounts
    FROM snapshots GROUP BY ALL
    UNION ALL
    SELECT 'pnl_1m' AS view_name, time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
           '' AS detail, ['daily_pnl', 'total_value', 'sum_total_value'] AS names,
           [avg(daily_pnl), avg(total_value), sum(total_value)] AS amounts
    FROM snapshots GROUP BY ALL
    UNION ALL
    SELECT 'traded_value_15m' AS view_name, time_bucket(INTERVAL 15 MINUTE, happened) AS time, instance,
           '' AS detail, ['value'] AS names,
           [sum(value)] AS amounts
    FROM trades GROUP BY ALL
    UNION ALL
    SELECT 'traded_value_30m' AS view_name, time_bucket(INTERVAL 30 MINUTE, happened) AS time, instance,
           '' AS detail, ['value'] AS names,
           [sum(value)] AS amounts
    FROM trades GROUP BY ALL
    UNION ALL
    SELECT 'traded_value_by_direction_15m' AS view_name, time_bucket(INTERVAL 15 MINUTE, happened) AS time, instance,
           direction AS detail, ['value'] AS names,
           [sum(value)] AS amounts
    FROM trades GROUP BY ALL
    UNION ALL
    SELECT 'market_value_1m' AS view_name, time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
           '' AS detail, ['market_value'] AS names,
           [sum(market_value)] AS amounts
    FROM positions GROUP BY ALL
    UNION ALL
    SELECT 'position_diff_1m' AS view_name, time_bucket(INTERVAL 1 MINUTE, happened) AS time, instance,
           '' AS detail, ['real_position', 'target_position'] AS names,
           [avg(real_position), avg(target_position)] AS amounts
    FROM positions GROUP BY ALL
)
WHERE time IS NOT NULL
