-- uses: first_positions
SELECT instance, market_type, code,
       row_number() OVER (PARTITION BY instance, market_type, code ORDER BY agreements) AS episode,
       min(happened) AS started, last(next ORDER BY happened, src_partition, src_offset) AS resolved,
       count(*) AS reports, max(gap) AS max_gap
FROM (
    SELECT *, abs(real_position - server_position) AS gap, lead(happened) OVER book AS next,
           count(*) FILTER (real_position = server_position) OVER book AS agreements
    FROM first_positions WHERE isfinite(real_position) AND isfinite(server_position)
    WINDOW book AS (PARTITION BY instance, market_type, code ORDER BY happened, src_partition, src_offset)
)
WHERE gap > 0
GROUP BY instance, market_type, code, agreements
