-- The users' 5-minute totals, summarized per hour.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
totals AS (
    SELECT user_id, window_start, sum(amount) AS total FROM events GROUP BY ALL
)
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS n_user_windows,
    max(total)::BIGINT AS peak_total, sum(total)::BIGINT AS total
FROM totals
GROUP BY ALL
