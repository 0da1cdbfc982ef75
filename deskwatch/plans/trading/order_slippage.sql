-- uses: fills
SELECT o.*, window_price,
       10000 * (avg_price - window_price) / window_price * CASE side WHEN 'buy' THEN 1 ELSE -1 END + 0 AS slippage_bps
FROM (
    SELECT ds, instance, market_type, order_ref, code, side, count(*) AS fills, sum(volume) AS volume,
           min(happened) AS first_time, sum(price * volume) / sum(volume) AS avg_price
    FROM fills WHERE side IN ('buy', 'sell') AND order_ref <> '' GROUP BY ALL
) o
JOIN (
    SELECT market_type, code, time_bucket(INTERVAL 15 MINUTE, happened) AS time,
           sum(price * volume) / sum(volume) AS window_price
    FROM fills WHERE side IN ('buy', 'sell') GROUP BY ALL
) w ON o.market_type IS NOT DISTINCT FROM w.market_type AND o.code IS NOT DISTINCT FROM w.code
   AND w.time = time_bucket(INTERVAL 15 MINUTE, first_time)
