-- Each employee's rows from before and after the view was attached, and their salary total.
SELECT emp_id, emp_name,
    count(*) FILTER (inserted_ts < TIMESTAMPTZ '2023-10-01 00:00:00+00') AS n_backfilled,
    count(*) FILTER (inserted_ts >= TIMESTAMPTZ '2023-10-01 00:00:00+00') AS n_live,
    coalesce(sum(salary), 0)::DECIMAL(19, 2) AS salary_total
FROM emp_inserts
GROUP BY ALL
