-- uses: topic_headers
SELECT stream, instance, count(*) AS records, min(event_time) AS first_event_ms, max(event_time) AS last_event_ms,
       count(*) FILTER (active) AS active
FROM topic_headers
GROUP BY ALL
