-- uses: fills
SELECT market_type, code, time_bucket(INTERVAL 15 MINUTE, happened) AS time,
       first(price ORDER BY happened, src_partition, src_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY happened, src_partition, src_offset) AS close_price,
       count(*) AS fills, sum(volume) AS volume, sum(price * volume) / sum(volume) AS vwap
FROM fills
GROUP BY ALL
