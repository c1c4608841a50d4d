-- Early, on-time and late totals of 2-minute windows.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 2 MINUTE, epoch_ms(event_ms)) AS window_start,
        time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') AS batch_ts
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
watermarks AS (
    SELECT batch_ts,
        max(max(event_ms)) OVER (
            ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - 120000 AS before_ms,
        CASE WHEN batch_ts = max(batch_ts) OVER () THEN 9223372036854775807
            ELSE max(max(event_ms)) OVER (ORDER BY batch_ts) - 120000 END AS after_ms
    FROM events
    GROUP BY batch_ts
),
advances AS (
    SELECT after_ms, min(batch_ts) AS reached_in FROM watermarks GROUP BY after_ms
),
arrivals AS (
    SELECT user_id, window_start, batch_ts, reached_in AS closed_in, sum(amount) AS amount
    FROM events ASOF JOIN advances ON epoch_ms(window_start) + 120000 <= after_ms
    GROUP BY ALL
),
panes AS (
    SELECT user_id, window_start, batch_ts, closed_in FROM arrivals
    UNION
    SELECT user_id, window_start, closed_in, closed_in FROM arrivals WHERE batch_ts <= closed_in
)
SELECT user_id, window_start, batch_ts,
    CASE WHEN batch_ts < closed_in THEN 'early' WHEN batch_ts = closed_in THEN 'on_time' ELSE 'late' END
        AS timing,
    (sum(amount) OVER (PARTITION BY user_id, window_start ORDER BY batch_ts))::BIGINT AS total
FROM panes LEFT JOIN arrivals USING (user_id, window_start, batch_ts, closed_in)
