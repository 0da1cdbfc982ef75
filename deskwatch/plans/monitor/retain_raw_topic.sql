SELECT src_partition, src_offset, make_timestamp(epoch_us(src_time)) AS src_time,
       lower(hex(key)) AS key_hex, lower(hex(value)) AS value_hex
FROM envelopes
