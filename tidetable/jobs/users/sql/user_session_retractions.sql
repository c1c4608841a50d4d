-- Sessions rebuilt from scratch after each batch, and compared with those before it.
WITH events AS (
    SELECT user_id, event_ms, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') AS arrived_in,
        event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS final_pause_ms
    FROM user_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
),
-- Rows of different final sessions never share an earlier one.
grouped AS (
    SELECT *, count(*) FILTER (final_pause_ms > 60000) OVER (PARTITION BY user_id ORDER BY event_ms)
        AS final_no
    FROM events
),
views AS (
    SELECT DISTINCT user_id, final_no, arrived_in AS batch_ts, unnest([-1, 1]) AS sign FROM grouped
),
visible AS (
    SELECT user_id, final_no, batch_ts, sign, event_ms, amount,
        event_ms - lag(event_ms) OVER (PARTITION BY user_id, final_no, batch_ts, sign ORDER BY event_ms)
            AS pause_ms
    FROM views JOIN grouped USING (user_id, final_no)
    WHERE arrived_in < batch_ts OR (arrived_in = batch_ts AND sign = 1)
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 60000) OVER (
        PARTITION BY user_id, final_no, batch_ts, sign ORDER BY event_ms
    ) AS session_no
    FROM visible
),
sessions AS (
    SELECT user_id, batch_ts, epoch_ms(min(event_ms)) AS session_start,
        epoch_ms(max(event_ms) + 60000) AS session_end, count(*) AS n_rows, sum(amount)::BIGINT AS total, sign
    FROM numbered
    GROUP BY user_id, final_no, batch_ts, sign, session_no
)
SELECT user_id, batch_ts, session_start, session_end, n_rows, total, sum(sign)::INTEGER AS sign
FROM sessions
GROUP BY ALL
HAVING sum(sign) <> 0
