-- uses: snapshots
SELECT row_number() OVER (ORDER BY time, instance NULLS LAST) AS seq, *
FROM (
    SELECT date_trunc('minute', happened) AS time, instance, avg(daily_pnl) AS daily_pnl,
           avg(total_value) AS total_value, sum(total_value) AS sum_total_value
    FROM snapshots WHERE happened IS NOT NULL GROUP BY ALL
)
