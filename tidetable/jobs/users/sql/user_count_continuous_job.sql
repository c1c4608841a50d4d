-- A window's whole total at every tick of event time.
WITH events AS (
    SELECT *, coalesce(event_count, 0) AS amount,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start,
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
kept AS (
    SELECT events.*, epoch_ms(window_start) + 300000 AS end_ms
    FROM events JOIN watermarks USING (batch_ts)
    WHERE before_ms IS NULL OR end_ms > before_ms
),
windows AS (
    SELECT user_id, window_start, end_ms, min(batch_ts) AS first_batch,
        first(event_ms ORDER BY batch_ts, seq) AS first_ms
    FROM kept
    GROUP BY ALL
),
minutes AS (
    SELECT *, unnest(generate_series(end_ms - 300000, end_ms, 60000)) AS tick_ms FROM windows
),
ticks AS (
    SELECT user_id, window_start, tick_ms, greatest(first_batch, reached_in) AS fired_in
    FROM minutes ASOF JOIN advances ON tick_ms <= after_ms
    WHERE tick_ms = end_ms OR (tick_ms % 120000 = 0 AND tick_ms > first_ms)
)
SELECT user_id, window_start, epoch_ms(tick_ms) AS tick_ts, sum(amount)::BIGINT AS total
FROM ticks JOIN kept USING (user_id, window_start)
WHERE batch_ts <= fired_in
GROUP BY ALL
