SELECT (4 - grouping(ds) - grouping(market_type) - grouping(instance) - grouping(code))::INT AS depth,
       ds, market_type, instance, code, count(*) AS trades, sum(value) AS value, count(DISTINCT code) AS codes
FROM trade_records
WHERE isfinite(value)
GROUP BY ROLLUP (ds, market_type, instance, code)
HAVING count(*) > 0
