SELECT instance, coalesce(array_to_string([coalesce(name, '') FOR name IN "columns"], ','), '') AS layout,
       count(*) AS reports,
       count(*) FILTER (NOT list_has_all(
           "columns", ['target_position', 'real_position', 'market_value', 'target_market_value', 'server_position']
       )) AS incomplete,
       count(*) FILTER (list_unique("columns") < list_count("columns")) AS ambiguous,
       sum(len(excess))::BIGINT AS matrix_rows,
       sum(len([cells FOR cells IN excess IF cells < 0]))::BIGINT AS short_rows,
       sum(len([cells FOR cells IN excess IF cells > 0]))::BIGINT AS long_rows
FROM (
    SELECT DISTINCT ON (src_partition, src_offset) instance, "columns",
           coalesce([coalesce(len(entry.data), 0) - len("columns") FOR entry IN "rows"], []) AS excess
    FROM instrument_records WHERE "columns" IS NOT NULL
)
GROUP BY ALL
