-- uses: snapshots
SELECT src_partition, src_offset, happened AS time, instance, market_value,
       avg(market_value) OVER (
           PARTITION BY instance ORDER BY happened, src_partition, src_offset ROWS 15 PRECEDING
       ) AS moving_avg_15min
FROM snapshots
WHERE happened IS NOT NULL
