-- Every inserted row, repeated keys included.
SELECT seq, emp_id, emp_name, work_place, age, depart, salary FROM emp_inserts
