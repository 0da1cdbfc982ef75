-- uses: topic_snapshots
SELECT time, instance, market_type, count(*) AS snapshots, count(*) FILTER (late) AS late_snapshots,
       avg(cash) FILTER (NOT late) AS cash_on_time, avg(cash) AS cash, max(src_time) AS last_arrival
FROM (SELECT *, date_trunc('minute', happened) AS time, src_time >= time + INTERVAL 1 MINUTE AS late FROM topic_snapshots)
WHERE happened IS NOT NULL
GROUP BY ALL
