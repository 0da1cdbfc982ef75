-- uses: trades
-- Distinct trades with an event time, a price and a volume.
SELECT DISTINCT *, lower(trim(direction, ' ')) AS side FROM trades
WHERE happened IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
