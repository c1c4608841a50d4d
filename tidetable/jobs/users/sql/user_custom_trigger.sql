-- Firings on a purchase, a logout and the window's end; errors and logouts empty the window.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
stretches AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY user_id, window_start) AS is_last,
        count(*) FILTER (event_kind IN ('error', 'logout')) OVER (
            PARTITION BY user_id, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS n_purges
    FROM events
),
held AS (
    SELECT *, count(*) OVER contents AS n_rows, (sum(amount) OVER contents)::BIGINT AS total
    FROM stretches
    WINDOW contents AS (PARTITION BY user_id, window_start, n_purges ORDER BY seq)
),
firings AS (
    SELECT *, event_kind AS cause FROM held WHERE event_kind IN ('buy', 'logout')
    UNION ALL
    SELECT *, 'timer' FROM held WHERE is_last AND coalesce(event_kind, '') NOT IN ('error', 'logout')
)
SELECT user_id, window_start,
    row_number() OVER (PARTITION BY user_id, window_start ORDER BY seq, cause = 'timer') AS pane_no,
    cause, n_rows, total
FROM firings
