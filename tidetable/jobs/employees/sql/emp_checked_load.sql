-- Inserted rows by the first column that breaks a rule.
SELECT
    CASE
        WHEN emp_id IS NULL OR emp_id < 0 THEN 'emp_id'
        WHEN emp_name IS NULL OR trim(emp_name, ' ') = '' THEN 'emp_name'
        WHEN age NOT BETWEEN 0 AND 127 THEN 'age'
        WHEN salary < 0 OR salary >= 1000000 THEN 'salary'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS n_rows
FROM emp_inserts
GROUP BY ALL
