-- Head count and payroll per work place and department.
SELECT work_place, depart, sum(sign)::BIGINT AS head_count,
    coalesce(sum(salary * sign), 0)::DECIMAL(19, 2) AS payroll
FROM emp_changes
WHERE sign IN (1, -1)
GROUP BY ALL
HAVING sum(sign) > 0
