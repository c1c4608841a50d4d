-- The signed salary total of each employee who still exists.
SELECT emp_id, emp_name, sum(sign)::BIGINT AS net_rows,
    coalesce(sum(salary * sign), 0)::DECIMAL(19, 2) AS salary_total
FROM emp_changes
WHERE sign IN (1, -1)
GROUP BY ALL
HAVING sum(sign) > 0
