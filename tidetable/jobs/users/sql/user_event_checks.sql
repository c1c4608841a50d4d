-- How many events each check stage saw, passed and failed.
WITH outcomes AS (
    SELECT CASE
        WHEN user_id IS NULL THEN 1
        WHEN event_ms IS NULL THEN 2
        WHEN event_count IS NULL OR event_count < 0 THEN 3
        WHEN epoch_us(arrival_ts) - event_ms::HUGEINT * 1000 NOT BETWEEN 0 AND 86400000000 THEN 4
        ELSE 5
    END AS stopped_at
    FROM user_events
)
SELECT stage, count(stopped_at) AS n_in, count(*) FILTER (stopped_at > position) AS n_passed,
    count(*) FILTER (stopped_at = position) AS n_failed
FROM (VALUES (1, 'check_user'), (2, 'check_time'), (3, 'check_count'), (4, 'check_clock'))
    stages(position, stage)
LEFT JOIN outcomes ON stopped_at >= position
GROUP BY stage
