-- The lines of the CSV and TSV files that are exactly one valid record.
WITH lines AS (
    SELECT *, if(file_name LIKE '%.csv', ',', chr(9)) AS separator,
        '("(?:[^"]|"")*"|(?:[^"' || separator || '][^' || separator || ']*)?)' || separator AS field
    FROM emp_file_lines
    WHERE file_name LIKE '%.csv' OR file_name LIKE '%.tsv'
),
records AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || separator, field, 1),
        lambda text: nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
    ) AS f
    FROM lines
    WHERE regexp_full_match(line_text || separator, repeat(field, 6))
)
SELECT file_name, try_cast(f[1] AS BIGINT) AS emp_id, f[2] AS emp_name, f[3] AS work_place,
    try_cast(f[4] AS SMALLINT) AS age, f[5] AS depart, try_cast(f[6] AS DECIMAL(9, 2)) AS salary
FROM records
WHERE f[1] SIMILAR TO '[0-9]+' AND emp_id IS NOT NULL
    AND (f[4] IS NULL OR (f[4] SIMILAR TO '[0-9]+' AND age <= 255))
    AND (f[6] IS NULL OR f[6] SIMILAR TO '-?[0-9]{1,7}(\.[0-9]{1,2})?')
