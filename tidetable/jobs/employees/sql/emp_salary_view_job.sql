-- The salary total per employee.
SELECT emp_id, emp_name, coalesce(sum(salary), 0)::DECIMAL(19, 2) AS salary_total
FROM emp_inserts
GROUP BY ALL
