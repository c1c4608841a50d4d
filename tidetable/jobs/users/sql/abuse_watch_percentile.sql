-- Each window's busiest user among the first 95 percent of its rows.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
firings AS (
    SELECT window_start, count(*) AS n_rows,
        list(arrival_ts ORDER BY arrival_ts)[(count(*) * 95 + 99) // 100] AS fire_ts
    FROM events
    GROUP BY window_start
),
early AS (
    SELECT window_start, n_rows, fire_ts, user_id, count(*) AS user_rows
    FROM events JOIN firings USING (window_start)
    WHERE arrival_ts <= fire_ts
    GROUP BY ALL
)
SELECT window_start, n_rows, fire_ts AT TIME ZONE 'UTC' AS fire_ts, sum(user_rows)::BIGINT AS n_early,
    first(user_id ORDER BY user_rows DESC, user_id) AS top_user_id, max(user_rows) AS top_user_rows
FROM early
GROUP BY ALL
