-- uses: log_trades
SELECT time_bucket(INTERVAL 15 MINUTE, happened) AS time, instance,
       count(*) FILTER (in_old) AS trades_before, count(*) FILTER (in_new) AS trades_after,
       sum(value) FILTER (in_old) AS value_before, sum(value) FILTER (in_new) AS value_after
FROM (
    SELECT *, log = 'topic' AS in_old,
           log = 'replay' OR NOT EXISTS (
               FROM envelope_replays r WHERE r.src_partition = t.src_partition AND r.src_offset = t.src_offset
           ) AS in_new
    FROM log_trades t WHERE happened IS NOT NULL
)
GROUP BY ALL
