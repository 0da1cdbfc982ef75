-- uses: log_keys wire_steps
SELECT *, ds IS NOT NULL AS decoded,
       CASE WHEN ds // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(ds // 1000 * 1000000) END AS trading_day,
       CASE WHEN event_time // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(event_time // 1000 * 1000000) END AS happened,
       CASE WHEN log_time // 1000000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(log_time // 1000000 * 1000000) END AS logged
FROM (SELECT log, stream, src_partition, src_offset, make_timestamp(epoch_us(src_time)) AS src_time FROM log_keys)
LEFT JOIN (
    SELECT log, src_partition, src_offset,
           coalesce(arg_max(whole, step) FILTER (field = 1 AND wire = 0), 0) AS ds,
           coalesce(arg_max(text, step) FILTER (field = 2 AND wire = 2), '') AS instance,
           coalesce(arg_max(text, step) FILTER (field = 3 AND wire = 2), '') AS market_type,
           coalesce(arg_max(whole, step) FILTER (field = 4 AND wire = 0), 0) AS event_time,
           coalesce(arg_max(whole, step) FILTER (field = 5 AND wire = 0), 0) AS log_time,
           coalesce(arg_max(reals[1], step) FILTER (field = 11 AND wire = 1), 0) AS total_value,
           coalesce(arg_max(reals[1], step) FILTER (field = 12 AND wire = 1), 0) AS cash,
           coalesce(arg_max(reals[1], step) FILTER (field = 19 AND wire = 1), 0) AS frozen_cash,
           coalesce(arg_max(reals[1], step) FILTER (field = 18 AND wire = 1), 0) AS daily_pnl,
           coalesce(arg_max(reals[1], step) FILTER (field = 13 AND wire = 1), 0) AS market_value,
           coalesce(arg_max(reals[1], step) FILTER (field = 14 AND wire = 1), 0) AS margin,
           coalesce(arg_max(reals[1], step) FILTER (field = 15 AND wire = 1), 0) AS commission,
           coalesce(arg_max(reals[1], step) FILTER (field = 16 AND wire = 1), 0) AS server_margin,
           coalesce(arg_max(reals[1], step) FILTER (field = 17 AND wire = 1), 0) AS server_commission
    FROM wire_steps
    WHERE part = 'value'
    GROUP BY ALL
    HAVING bool_or(broken OR (field IN (2, 3) AND wire = 2 AND text IS NULL)) IS NOT TRUE
) USING (log, src_partition, src_offset)
WHERE stream = 'account_snapshot'
