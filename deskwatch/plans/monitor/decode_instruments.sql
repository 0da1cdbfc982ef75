-- uses: topic_reports
SELECT src_partition, src_offset, decoded,
       * EXCLUDE (src_partition, src_offset, decoded, stream, src_time, trading_day, happened, logged)
FROM topic_reports
