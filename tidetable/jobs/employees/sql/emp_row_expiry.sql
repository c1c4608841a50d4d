-- The rows of the last 365 days, archived from 180 days on.
WITH inserts AS (
    SELECT * REPLACE (inserted_ts AT TIME ZONE 'UTC' AS inserted_ts) FROM emp_inserts
)
SELECT seq, emp_id, emp_name, work_place, age, depart, salary, inserted_ts,
    if(inserted_ts + INTERVAL 180 DAY <= TIMESTAMP '2024-03-02', 'archive', 'live') AS tier
FROM inserts
WHERE inserted_ts + INTERVAL 365 DAY > TIMESTAMP '2024-03-02'
