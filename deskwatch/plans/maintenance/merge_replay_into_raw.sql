SELECT src_partition, src_offset, make_timestamp(epoch_us(coalesce(new, old).src_time)) AS src_time,
       lower(hex(coalesce(new, old).key)) AS key_hex, lower(hex(coalesce(new, old).value)) AS value_hex,
       CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
            WHEN new IS NOT DISTINCT FROM old THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT src_partition, src_offset, struct_pack(key, value, src_time) AS old FROM envelopes)
FULL JOIN (SELECT DISTINCT src_partition, src_offset, struct_pack(key, value, src_time) AS new FROM envelope_replays)
USING (src_partition, src_offset)
