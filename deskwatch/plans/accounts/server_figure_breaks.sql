-- uses: snapshots
SELECT ds, instance, market_type, figure, count(*) AS compared, count(*) FILTER (own <> server) AS breaks,
       max(abs(own - server)) AS max_gap, min(happened) FILTER (own <> server) AS first_break,
       max(happened) FILTER (own <> server) AS last_break
FROM (
    SELECT *, 'margin' AS figure, margin AS own, server_margin AS server FROM snapshots
    UNION SELECT *, 'commission', commission, server_commission FROM snapshots
)
WHERE happened IS NOT NULL AND isfinite(own) AND isfinite(server)
GROUP BY ALL
