-- Per hour, how the on-time totals differ from the complete ones.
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
        ) - 120000 AS watermark_ms
    FROM events
    GROUP BY batch_ts
),
judged AS (
    SELECT *, coalesce(watermark_ms - epoch_ms(window_start) - 300000, -1) AS past_end_ms
    FROM events JOIN watermarks USING (batch_ts)
),
totals AS (
    SELECT user_id, window_start, sum(amount) FILTER (past_end_ms < 0) AS fast, sum(amount) AS complete
    FROM judged
    GROUP BY ALL
)
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS n_windows,
    count(*) FILTER (fast IS NULL) AS n_missing, count(*) FILTER (fast <> complete) AS n_wrong,
    coalesce(sum(fast), 0)::BIGINT AS fast_total, sum(complete)::BIGINT AS full_total
FROM totals
GROUP BY ALL
