-- Salary statistics per employee.
SELECT emp_id, emp_name, count(*) AS n_rows, sum(salary)::DECIMAL(19, 2) AS salary_sum,
    min(salary) AS salary_min, max(salary) AS salary_max, avg(salary) AS salary_avg
FROM emp_inserts
GROUP BY ALL
