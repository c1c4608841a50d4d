-- The rows that no other cancels. A state and its cancel cross the same level of the balance in turn.
WITH changes AS (
    SELECT *, sum(sign) OVER (PARTITION BY work_place, emp_id, emp_name ORDER BY seq) + (sign = -1)::INTEGER
        AS level
    FROM emp_changes
    WHERE sign IN (1, -1)
)
SELECT seq, emp_id, emp_name, work_place, age, depart, salary, sign
FROM changes
WINDOW crossings AS (PARTITION BY work_place, emp_id, emp_name, level ORDER BY seq)
QUALIFY if(sign = 1, lead(seq) OVER crossings, lag(seq) OVER crossings) IS NULL
