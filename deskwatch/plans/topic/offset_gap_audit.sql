SELECT src_partition, below + 1 AS first_missing, above - 1 AS last_missing, above - below - 1 AS missing,
       (SELECT count(DISTINCT r.src_offset) FROM envelope_replays r
        WHERE r.src_partition = steps.src_partition AND r.src_offset > below AND r.src_offset < above) AS recoverable,
       time_before, time_after
FROM (
    SELECT src_partition, src_offset AS above, lag(src_offset) OVER along AS below,
           make_timestamp(epoch_us(src_time)) AS time_after, lag(time_after) OVER along AS time_before
    FROM envelopes WINDOW along AS (PARTITION BY src_partition ORDER BY src_offset)
) steps
WHERE above - below > 1
