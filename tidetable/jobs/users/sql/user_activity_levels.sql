-- Users per 5-minute window and power of two of their number of events.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
counts AS (
    SELECT user_id, window_start, count(*) AS n_events FROM events GROUP BY ALL
)
SELECT window_start, (2 ** floor(log2(n_events)))::BIGINT AS min_events, count(*) AS n_users
FROM counts
GROUP BY ALL
