-- The row with the highest version per work place and employee.
SELECT seq, emp_id, emp_name, work_place, age, depart, salary, ver
FROM emp_inserts
QUALIFY row_number() OVER (PARTITION BY work_place, emp_id, emp_name
    ORDER BY ver DESC NULLS LAST, seq DESC) = 1
