-- The rows that do not meet the condition of the delete.
SELECT seq, emp_id, emp_name, work_place, age, depart, salary
FROM emp_inserts
WHERE (age >= 60 OR work_place = 'Velmora') IS NOT TRUE
