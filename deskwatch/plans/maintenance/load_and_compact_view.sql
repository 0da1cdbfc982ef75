-- uses: snapshots
SELECT date_trunc('minute', happened) AS time, instance, market_type, count(*) AS snapshots,
       avg(cash) AS cash, avg(total_value) AS total_value
FROM snapshots
WHERE happened IS NOT NULL
GROUP BY ALL
