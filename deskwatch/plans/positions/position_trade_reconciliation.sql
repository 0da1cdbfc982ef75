-- uses: first_positions kept_reports trades
WITH listed AS (
    SELECT k.*, code, CASE WHEN isfinite(real_position) THEN real_position ELSE 'NaN' END AS held
    FROM kept_reports k JOIN first_positions USING (src_partition, src_offset)
)
SELECT instance, market_type, code, from_time, to_time, sum(change) AS position_change, sum(traded) AS net_volume
FROM (
    SELECT instance, market_type, code, previous AS from_time, happened AS to_time, held AS change, 0 AS traded FROM listed
    UNION ALL
    SELECT instance, market_type, code, happened, next, -held, 0 FROM listed
    UNION ALL
    SELECT k.instance, k.market_type, code, previous, k.happened, 0,
           CASE lower(trim(direction, ' ')) WHEN 'buy' THEN volume WHEN 'sell' THEN -volume ELSE 0 END
    FROM (SELECT DISTINCT * FROM trades WHERE code IS NOT NULL AND isfinite(volume)) t
    JOIN kept_reports k ON k.instance IS NOT DISTINCT FROM t.instance AND k.market_type IS NOT DISTINCT FROM t.market_type
                       AND t.happened > previous AND t.happened <= k.happened
)
WHERE from_time IS NOT NULL AND to_time IS NOT NULL
GROUP BY ALL
HAVING NOT isnan(position_change) AND abs(position_change - net_volume) > 0.000001
