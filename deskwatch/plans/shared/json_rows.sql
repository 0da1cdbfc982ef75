-- uses: json_reports
SELECT * EXCLUDE (text, object), object IS NOT NULL AS parsed, object ->> '$.code' AS code,
       CASE WHEN object IS NOT NULL THEN json_extract_string(object, '$.data[*]')::DOUBLE[] END AS data
FROM (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (SELECT * EXCLUDE ("rows"), (generate_subscripts("rows", 1) - 1)::INT AS row_pos, unnest("rows") AS text
          FROM json_reports)
)
