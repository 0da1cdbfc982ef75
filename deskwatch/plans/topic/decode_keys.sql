-- uses: log_keys
SELECT src_partition, src_offset, stream, pan FROM log_keys WHERE log = 'topic'
