-- uses: trades
SELECT time_bucket(INTERVAL 5 MINUTE, happened) - to_minutes(back) AS time, time + INTERVAL 30 MINUTE AS window_end,
       instance, count(*) AS trades, sum(value) AS value, max(value) AS max_value
FROM (SELECT *, unnest(range(0, 30, 5)) AS back FROM trades)
WHERE happened IS NOT NULL AND isfinite(value)
GROUP BY ALL
