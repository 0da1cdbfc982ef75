-- uses: topic_headers
SELECT stream, allowance_s, count(*) AS records, count(*) FILTER (lateness > allowance_s) AS late_records,
       count(DISTINCT (instance, date_trunc('minute', happened))) FILTER (lateness > allowance_s) AS windows_hit
FROM (
    SELECT *, unnest([0, 10, 60, 600, 3600, 86400]) AS allowance_s,
           epoch(max(happened) OVER (PARTITION BY stream, src_partition ORDER BY src_offset)) - epoch(happened) AS lateness
    FROM topic_headers WHERE happened IS NOT NULL
)
GROUP BY ALL
