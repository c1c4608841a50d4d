-- Totals without and with the rows that came within 10 minutes of grace.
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
)
SELECT user_id, window_start, coalesce(sum(amount) FILTER (past_end_ms < 0), 0)::BIGINT AS on_time_total,
    sum(amount)::BIGINT AS final_total, count(*) FILTER (past_end_ms >= 0) AS n_late
FROM judged
WHERE past_end_ms < 600000
GROUP BY ALL
