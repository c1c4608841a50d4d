-- All rows, with low support salaries raised and moved to service.
WITH judged AS (
    SELECT *, depart = 'Support' AND salary < 10000 AS matches FROM emp_inserts
)
SELECT seq, emp_id, emp_name, work_place, age, if(matches, 'Service', depart) AS depart,
    if(matches, 10000, salary)::DECIMAL(9, 2) AS salary
FROM judged
