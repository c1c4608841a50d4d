-- Sessions that end after more than 30 idle minutes.
WITH pauses AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS pause_ms
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY user_id ORDER BY event_ms) AS session_no
    FROM pauses
)
SELECT user_id, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms) + 1800000) AS session_end,
    count(*) AS n_rows, sum(coalesce(event_count, 0))::BIGINT AS total
FROM numbered
GROUP BY user_id, session_no
