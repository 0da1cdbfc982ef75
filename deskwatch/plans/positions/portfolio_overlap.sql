-- uses: first_positions reports
WITH holdings AS (
    SELECT instance, market_type, code, sign(market_value) AS direction, abs(market_value) AS stake
    FROM first_positions
    SEMI JOIN (
        SELECT * FROM reports WHERE happened IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY instance, market_type ORDER BY happened DESC, src_partition DESC, src_offset DESC) = 1
    ) USING (src_partition, src_offset)
    WHERE isfinite(market_value) AND market_value <> 0
)
SELECT instance, market_type,
       (row_number() OVER (PARTITION BY instance, market_type ORDER BY overlap DESC, peer))::INT AS place,
       peer, shared_codes, overlap
FROM (
    SELECT a.instance, market_type, b.instance AS peer, count(*) AS shared_codes, sum(least(a.stake, b.stake)) AS overlap
    FROM holdings a JOIN holdings b USING (market_type, code, direction)
    WHERE a.instance <> b.instance GROUP BY ALL
)
QUALIFY place <= 3
