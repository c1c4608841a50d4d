-- 2-minute totals as a change log.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 2 MINUTE, epoch_ms(event_ms)) AS window_start,
        time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') AS batch_ts
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
panes AS (
    SELECT user_id, window_start, batch_ts, sum(amount) AS gained,
        sum(sum(amount)) OVER arrival AS total, row_number() OVER arrival AS pane_no
    FROM events
    GROUP BY user_id, window_start, batch_ts
    WINDOW arrival AS (PARTITION BY user_id, window_start ORDER BY batch_ts)
)
SELECT user_id, window_start, batch_ts, 1 AS sign, total::BIGINT AS total FROM panes
UNION ALL
SELECT user_id, window_start, batch_ts, -1, (total - gained)::BIGINT FROM panes WHERE pane_no > 1
