-- uses: log_keys
SELECT src_partition, src_offset, stream, lower(hex(value)) AS value_hex FROM log_keys WHERE log = 'topic'
