-- The first row per work place and employee, with all their salaries added up.
SELECT seq AS first_seq, emp_id, emp_name, work_place, age, depart,
    coalesce(sum(salary) OVER employee, 0)::DECIMAL(19, 2) AS salary
FROM emp_inserts
WINDOW employee AS (PARTITION BY work_place, emp_id, emp_name)
QUALIFY seq = min(seq) OVER employee
