-- One department's rows of one summer.
SELECT seq, emp_id, emp_name, work_place, age, depart, salary, inserted_ts AT TIME ZONE 'UTC' AS inserted_ts,
    strftime(inserted_ts AT TIME ZONE 'UTC', '%Y%m')::INTEGER AS insert_month
FROM emp_inserts
WHERE depart = 'Logistics'
    AND emp_inserts.inserted_ts >= TIMESTAMPTZ '2023-06-15 00:00:00+00'
    AND emp_inserts.inserted_ts < TIMESTAMPTZ '2023-09-01 00:00:00+00'
