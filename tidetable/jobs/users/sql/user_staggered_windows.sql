-- Totals in 5-minute windows shifted by the user's id.
WITH events AS (
    SELECT *, (user_id % 300 + 300) % 300 * 1000 AS offset_ms
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
)
SELECT user_id,
    time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms - offset_ms)) + to_milliseconds(offset_ms)
        AS window_start,
    count(*) AS n_rows, sum(coalesce(event_count, 0))::BIGINT AS total
FROM events
GROUP BY ALL
