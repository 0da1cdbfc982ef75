SELECT *,
       CASE WHEN ds // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(ds // 1000 * 1000000) END AS trading_day,
       CASE WHEN event_time // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(event_time // 1000 * 1000000) END AS happened,
       CASE WHEN log_time // 1000000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(log_time // 1000000 * 1000000) END AS logged
FROM instrument_json
