-- uses: reports
-- An account's last report of each second that states real positions, with its neighbours' times.
SELECT *, row_number() OVER account AS number, lag(happened) OVER account AS previous, lead(happened) OVER account AS next
FROM (
    SELECT instance, market_type, happened, src_partition, src_offset FROM reports
    WHERE happened IS NOT NULL AND list_contains("columns", 'real_position')
    QUALIFY row_number() OVER (PARTITION BY instance, market_type, happened ORDER BY src_partition DESC, src_offset DESC) = 1
)
WINDOW account AS (PARTITION BY instance, market_type ORDER BY happened)
