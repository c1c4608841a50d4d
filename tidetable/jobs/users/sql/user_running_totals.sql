-- Each user's total over all time.
SELECT user_id, count(*) AS n_rows, sum(coalesce(event_count, 0))::BIGINT AS total
FROM user_events
WHERE user_id IS NOT NULL
GROUP BY ALL
