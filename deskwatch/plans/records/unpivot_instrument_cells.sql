SELECT src_partition, src_offset, instance, row_pos, code, column_pos, "columns"[column_pos + 1] AS column_name, cell
FROM (
    SELECT *, entry.code, (generate_subscripts(entry.data, 1) - 1)::INT AS column_pos, unnest(entry.data) AS cell
    FROM (SELECT *, (generate_subscripts("rows", 1) - 1)::INT AS row_pos, unnest("rows") AS entry FROM instrument_records)
)
