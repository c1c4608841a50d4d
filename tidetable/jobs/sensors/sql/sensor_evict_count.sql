-- Each minute's average of the 10 readings that arrived last.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
judged AS (
    SELECT *, row_number() OVER newest_first <= 10 AS kept
    FROM readings
    WINDOW newest_first AS (PARTITION BY sensor_id, window_start ORDER BY seq DESC)
)
SELECT sensor_id, window_start, count(*) AS n_readings, count(*) FILTER (kept) AS n_kept,
    avg(temperature) FILTER (kept) AS avg_temperature
FROM judged
GROUP BY ALL
