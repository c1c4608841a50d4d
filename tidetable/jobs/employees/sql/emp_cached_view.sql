-- Each employee's latest row, totalled by work place and by department.
WITH latest AS (
    FROM emp_inserts WHERE emp_id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY emp_id)
),
labelled AS (
    SELECT 'work_place' AS report, work_place AS label, salary FROM latest
    UNION ALL
    SELECT 'depart', depart, salary FROM latest
)
SELECT report, label, count(*) AS n_employees, coalesce(sum(salary), 0)::DECIMAL(19, 2) AS salary_total
FROM labelled
GROUP BY ALL
