-- All rows, with the filled and computed columns.
SELECT seq, emp_id, coalesce(depart, 'unassigned') AS depart, salary,
    strftime(inserted_ts AT TIME ZONE 'UTC', '%Y%m')::INTEGER AS insert_month,
    (salary::DECIMAL(12, 2) * 12)::DECIMAL(12, 2) AS yearly_salary
FROM emp_inserts
