-- uses: reports
SELECT * EXCLUDE ("columns", entry), entry.code,
       entry.data[list_position("columns", 'target_position')] AS target_position,
       entry.data[list_position("columns", 'real_position')] AS real_position,
       entry.data[list_position("columns", 'market_value')] AS market_value,
       entry.data[list_position("columns", 'target_market_value')] AS target_market_value,
       entry.data[list_position("columns", 'server_position')] AS server_position
FROM (SELECT * EXCLUDE ("rows"), (generate_subscripts("rows", 1) - 1)::INT AS row_pos, unnest("rows") AS entry
      FROM reports)
