-- Every upsert as a state, and again as a cancel when the next one comes.
WITH states AS (
    SELECT *, row_number() OVER employee AS change_ver, lead(seq) OVER employee AS next_seq
    FROM emp_inserts
    WHERE emp_id IS NOT NULL
    WINDOW employee AS (PARTITION BY emp_id ORDER BY seq)
)
SELECT seq, emp_id, emp_name, work_place, age, depart, salary, 1::TINYINT AS sign, change_ver FROM states
UNION ALL
SELECT next_seq, emp_id, emp_name, work_place, age, depart, salary, (-1)::TINYINT, change_ver
FROM states
WHERE next_seq IS NOT NULL
