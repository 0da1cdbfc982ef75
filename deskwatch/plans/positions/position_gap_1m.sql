-- uses: positions
SELECT date_trunc('minute', happened) AS time, instance, count(*) AS positions, count(*) FILTER (gap > 0) AS off_target,
       avg(gap) AS mean_gap, max(gap) AS max_gap, first(code ORDER BY gap DESC, code) FILTER (gap > 0) AS worst_code
FROM (SELECT *, abs(real_position - target_position) AS gap FROM positions)
WHERE happened IS NOT NULL AND code IS NOT NULL AND isfinite(real_position) AND isfinite(target_position)
GROUP BY ALL
