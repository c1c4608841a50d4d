-- Each user's total per 5 minutes.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
)
SELECT strftime(window_start, '%Y-%m-%d %H:%M') AS window_label, user_id, sum(amount)::BIGINT AS total
FROM events
GROUP BY ALL
