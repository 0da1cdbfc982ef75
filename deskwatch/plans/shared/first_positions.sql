-- uses: positions
-- The first row of each code in each distinct report.
SELECT * FROM positions
WHERE code IS NOT NULL AND happened IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset, code ORDER BY row_pos) = 1
