-- uses: log_keys
SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(src_time))) AS time, src_partition, stream,
       count(*) AS records, sum(size)::BIGINT AS value_bytes, max(size) AS max_value_bytes,
       count(*) FILTER (copy > 1 AND key IS NOT NULL AND value IS NOT NULL) AS resent
FROM (
    SELECT *, coalesce(octet_length(value), 0) AS size,
           row_number() OVER (PARTITION BY src_partition, key, value ORDER BY src_offset) AS copy
    FROM log_keys WHERE log = 'topic'
)
GROUP BY ALL
