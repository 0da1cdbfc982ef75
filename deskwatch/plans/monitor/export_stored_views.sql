-- uses: topic_metrics
WITH metrics AS (
    SELECT * FROM topic_metrics
    UNION ALL BY NAME
    SELECT 'moving_avg' AS view_name, time, instance, '' AS detail, src_partition, src_offset,
           unnest(['market_value', 'moving_avg_15min']) AS metric, unnest([market_value, mean]) AS value
    FROM (
        SELECT *, happened AS time, avg(market_value) OVER recent AS mean
        FROM topic_snapshots
        WHERE happened IS NOT NULL
        WINDOW recent AS (PARTITION BY instance ORDER BY happened, src_partition, src_offset ROWS 15 PRECEDING)
    )
)
SELECT view_name,
       dense_rank() OVER (PARTITION BY view_name ORDER BY time, instance, detail, src_partition, src_offset) AS seq,
       time, instance, detail, src_partition, src_offset, metric, value
FROM metrics
