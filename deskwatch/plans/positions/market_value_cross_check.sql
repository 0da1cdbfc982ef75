-- uses: snapshots reports
SELECT r.*, snapshot_value, snapshot_value - position_value AS difference
FROM (
    SELECT date_trunc('minute', happened) AS time, instance, market_type,
           last(coalesce(list_sum([entry.data[place] FOR entry IN "rows" IF isfinite(entry.data[place])]), 0)
                ORDER BY happened, src_partition, src_offset) AS position_value
    FROM (SELECT *, list_position("columns", 'market_value') AS place FROM reports)
    WHERE happened IS NOT NULL GROUP BY ALL
) r
LEFT JOIN (
    SELECT date_trunc('minute', happened) AS time, instance, market_type,
           last(market_value ORDER BY happened, src_partition, src_offset) AS snapshot_value
    FROM snapshots WHERE isfinite(market_value) GROUP BY ALL
) s ON r.time = s.time AND r.instance IS NOT DISTINCT FROM s.instance AND r.market_type IS NOT DISTINCT FROM s.market_type
