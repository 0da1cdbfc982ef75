SELECT CASE WHEN newest - arrival_date > 1 THEN 'archive' ELSE 'raw' END AS tier, arrival_date, src_partition,
       count(*) AS records, min(src_offset) AS first_offset, max(src_offset) AS last_offset,
       coalesce(sum(octet_length(key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) - count(value) AS null_values
FROM (SELECT *, max(arrival_date) OVER () AS newest
      FROM (SELECT *, make_timestamp(epoch_us(src_time))::DATE AS arrival_date FROM envelopes))
GROUP BY ALL
