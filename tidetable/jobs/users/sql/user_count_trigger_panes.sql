-- A window's totals after every second row.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
)
SELECT user_id, window_start, row_number() OVER arrival // 2 AS pane_no, seq,
    amount::BIGINT + lag(amount) OVER arrival AS pane_total,
    (sum(amount) OVER arrival)::BIGINT AS running_total
FROM events
WINDOW arrival AS (PARTITION BY user_id, window_start ORDER BY seq)
QUALIFY row_number() OVER arrival % 2 = 0
