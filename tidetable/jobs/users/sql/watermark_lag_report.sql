-- Watermark and arrival lag per minute of arrival.
WITH events AS (
    SELECT event_ms, epoch_us(arrival_ts) // 1000 - event_ms AS lag_ms,
        time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') AS batch_ts
    FROM user_events
    WHERE event_ms IS NOT NULL
),
watermarks AS (
    SELECT batch_ts,
        max(max(event_ms)) OVER (
            ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - 120000 AS watermark_ms
    FROM events
    GROUP BY batch_ts
)
SELECT batch_ts, count(*) AS n_rows, watermark_ms, epoch_ms(batch_ts) - watermark_ms AS skew_ms,
    quantile_disc(lag_ms, 0.5) AS median_lag_ms, max(lag_ms) AS max_lag_ms,
    count(*) FILTER (event_ms < watermark_ms) AS n_behind
FROM events JOIN watermarks USING (batch_ts)
GROUP BY batch_ts, watermark_ms
