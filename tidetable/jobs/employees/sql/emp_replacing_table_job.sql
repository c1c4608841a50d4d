-- The last inserted row per work place and employee.
SELECT seq, emp_id, emp_name, work_place, age, depart, salary
FROM emp_inserts
QUALIFY seq = max(seq) OVER (PARTITION BY work_place, emp_id)
