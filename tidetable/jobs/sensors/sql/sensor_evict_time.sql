-- Each minute's average of its trailing 10 seconds.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
judged AS (
    SELECT *, event_ms > max(event_ms) OVER (PARTITION BY sensor_id, window_start) - 10000 AS kept
    FROM readings
)
SELECT sensor_id, window_start, count(*) AS n_readings, count(*) FILTER (kept) AS n_kept,
    avg(temperature) FILTER (kept) AS avg_temperature
FROM judged
GROUP BY ALL
