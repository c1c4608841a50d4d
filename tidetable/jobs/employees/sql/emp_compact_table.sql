-- All rows, but only the latest per employee in the compacted work place.
SELECT seq, emp_id, emp_name, work_place, age, depart, salary
FROM emp_inserts
QUALIFY work_place IS DISTINCT FROM 'Velmora' OR seq = max(seq) OVER (PARTITION BY work_place, emp_id)
