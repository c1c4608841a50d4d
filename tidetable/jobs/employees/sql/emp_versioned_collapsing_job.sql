-- The latest rows of the sign that a key's version has in surplus.
WITH changes AS (
    SELECT *, sum(sign) OVER (PARTITION BY work_place, emp_id, emp_name, ver) AS net,
        row_number() OVER (PARTITION BY work_place, emp_id, emp_name, ver, sign ORDER BY seq DESC) AS recency
    FROM emp_changes
    WHERE sign IN (1, -1)
)
SELECT seq, emp_id, emp_name, work_place, age, depart, salary, sign, ver
FROM changes
WHERE sign = sign(net) AND recency <= abs(net)
