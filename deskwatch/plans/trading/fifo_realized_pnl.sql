-- uses: fills
-- Each fill covers a stretch of its side's units; a buy and a sell match where their stretches overlap.
WITH lots AS (
    SELECT instance, market_type, code, dense_rank() OVER (ORDER BY instance, market_type, code) AS book, side, price, volume,
           sum(volume) OVER (
               PARTITION BY instance, market_type, code, side ORDER BY happened, src_partition, src_offset) AS upto
    FROM fills WHERE side IN ('buy', 'sell')
), matches AS (
    SELECT book, sum(closed) AS matched, sum(closed * margin) AS realized
    FROM (
        SELECT book, least(b.upto, s.upto) - greatest(b.upto - b.volume, s.upto - s.volume) AS closed,
               s.price - b.price AS margin
        FROM lots b JOIN lots s USING (book) WHERE b.side = 'buy' AND s.side = 'sell'
    )
    WHERE closed > 0 GROUP BY book
)
SELECT instance, market_type, code, coalesce(max(matched), 0) AS matched_volume, coalesce(max(realized), 0) AS realized_pnl,
       sum(CASE side WHEN 'buy' THEN volume ELSE -volume END) AS open_volume,
       sum(CASE side WHEN 'buy' THEN volume ELSE -volume END * price) + realized_pnl AS open_cost
FROM lots LEFT JOIN matches USING (book)
GROUP BY instance, market_type, code
