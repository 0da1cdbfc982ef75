-- uses: json_rows
SELECT src_partition, src_offset, row_pos, parsed, code, data FROM json_rows
