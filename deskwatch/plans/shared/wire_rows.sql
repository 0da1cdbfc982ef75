-- uses: wire_steps
SELECT log, src_partition, src_offset, row_id AS step,
       arg_max(text, wire_steps.step) FILTER (field = 1 AND wire = 2) AS code,
       flatten(list(reals ORDER BY wire_steps.step) FILTER (field = 2 AND wire IN (1, 2))) AS data,
       bool_or(broken OR (wire = 2 AND ((field = 1 AND text IS NULL) OR (field = 2 AND reals IS NULL)))) AS bad_row
FROM wire_steps
WHERE part = 'row'
GROUP BY log, src_partition, src_offset, row_id
