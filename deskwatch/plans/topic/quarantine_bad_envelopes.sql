-- uses: log_keys topic_headers
SELECT src_partition, src_offset,
       CASE WHEN key IS NULL THEN 'null_key'
            WHEN stream IS NULL THEN 'bad_key'
            WHEN stream NOT IN ('account_snapshot', 'trade', 'elixir_instrument') THEN 'unknown_stream'
            WHEN value IS NULL THEN 'null_value'
            WHEN event_time IS NULL THEN 'bad_value'
            WHEN event_time <= 0 OR happened IS NULL THEN 'bad_time'
            WHEN instance = '' THEN 'no_instance' END AS reason,
       stream, octet_length(value)::INT AS value_bytes
FROM log_keys LEFT JOIN topic_headers USING (stream, src_partition, src_offset)
WHERE log = 'topic' AND reason IS NOT NULL
