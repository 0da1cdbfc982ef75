-- uses: snapshots
SELECT *, lead(last_seen) OVER (PARTITION BY ds, instance, market_type ORDER BY last_seen) AS resumed,
       (epoch(coalesce(resumed, max(last_seen) OVER (PARTITION BY ds))) - epoch(last_seen))::BIGINT AS silent_s
FROM (SELECT DISTINCT ds, instance, market_type, happened AS last_seen FROM snapshots WHERE happened IS NOT NULL)
QUALIFY silent_s > 120
