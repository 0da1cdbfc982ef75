-- uses: snapshots
SELECT date_trunc('minute', happened) + to_minutes(age) AS time, instance, market_type, happened AS as_of,
       age > 0 AS carried, total_value, cash, daily_pnl
FROM (SELECT *, unnest(range(16)) AS age FROM snapshots WHERE happened IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY time, instance, market_type ORDER BY happened DESC, src_partition DESC, src_offset DESC) = 1
