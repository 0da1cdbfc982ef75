-- uses: topic_snapshots topic_trades topic_reports
SELECT stream, src_partition, src_offset, src_time, instance, event_time, happened, total_value <> 0 AS active
FROM topic_snapshots
UNION ALL
SELECT stream, src_partition, src_offset, src_time, instance, event_time, happened, volume <> 0 FROM topic_trades
UNION ALL
SELECT stream, src_partition, src_offset, src_time, instance, event_time, happened, len("rows") > 0 FROM topic_reports
