-- uses: snapshots
-- Each low reading opens a new stretch; a stretch with a high reading holds one alert.
SELECT instance, market_type, row_number() OVER (PARTITION BY instance, market_type ORDER BY stretch) AS alert,
       min(happened) FILTER (used >= 0.8) AS raised, last(next ORDER BY happened, src_partition, src_offset) AS cleared,
       max(used) AS peak_usage
FROM (
    SELECT *, count(*) FILTER (used < 0.7) OVER account AS stretch, lead(happened) OVER account AS next
    FROM (SELECT DISTINCT *, margin / total_value AS used FROM snapshots)
    WHERE happened IS NOT NULL AND isfinite(margin) AND isfinite(total_value) AND total_value > 0
    WINDOW account AS (PARTITION BY instance, market_type ORDER BY happened, src_partition, src_offset)
)
GROUP BY instance, market_type, stretch
HAVING max(used) >= 0.8
