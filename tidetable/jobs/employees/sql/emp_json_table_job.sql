-- The lines of the JSON files that are exactly one valid record. Numbers are read as written.
WITH objects AS MATERIALIZED (
    SELECT file_name,
        line_text AS line FROM emp_file_lines WHERE file_name LIKE '%.json' AND json_valid(line_text)
),
records AS (
    SELECT file_name, [
        if((line ->> 'emp_id') IS NULL, NULL, regexp_extract(line, '"emp_id"\s*:\s*([^,}\s]+)', 1)),
        line ->> 'name',
        line ->> 'work_place',
        if((line ->> 'age') IS NULL, NULL, regexp_extract(line, '"age"\s*:\s*([^,}\s]+)', 1)),
        line ->> 'depart',
        if((line ->> 'salary') IS NULL, NULL, regexp_extract(line, '"salary"\s*:\s*([^,}\s]+)', 1))
    ] AS f
    FROM objects
    WHERE coalesce(json_type(line, 'name'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(line, 'work_place'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(line, 'depart'), 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT file_name, try_cast(f[1] AS BIGINT) AS emp_id, f[2] AS emp_name, f[3] AS work_place,
    try_cast(f[4] AS SMALLINT) AS age, f[5] AS depart, try_cast(f[6] AS DECIMAL(9, 2)) AS salary
FROM records
WHERE f[1] SIMILAR TO '[0-9]+' AND emp_id IS NOT NULL
    AND (f[4] IS NULL OR (f[4] SIMILAR TO '[0-9]+' AND age <= 255))
    AND (f[6] IS NULL OR f[6] SIMILAR TO '-?[0-9]{1,7}(\.[0-9]{1,2})?')
