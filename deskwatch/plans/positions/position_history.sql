-- uses: first_positions kept_reports
SELECT instance, market_type, code, min(happened) AS valid_from, last(next ORDER BY happened) AS valid_to, real_position
FROM (
    SELECT k.*, code, real_position,
           number - row_number() OVER (PARTITION BY k.instance, k.market_type, code, real_position ORDER BY number) AS run
    FROM kept_reports k JOIN first_positions USING (src_partition, src_offset)
    WHERE isfinite(real_position) AND real_position <> 0
)
GROUP BY instance, market_type, code, real_position, run
