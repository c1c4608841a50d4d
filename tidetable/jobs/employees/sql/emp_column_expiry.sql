-- All rows, without the salaries that are 90 days old.
WITH inserts AS (
    SELECT * REPLACE (inserted_ts AT TIME ZONE 'UTC' AS inserted_ts) FROM emp_inserts
)
SELECT seq, emp_id, emp_name, work_place, age, depart,
    if(inserted_ts + INTERVAL 90 DAY <= TIMESTAMP '2024-03-02', NULL, salary) AS salary, inserted_ts
FROM inserts
