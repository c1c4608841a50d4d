-- The coldest reading per sensor and hour, the earliest on ties.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
)
SELECT sensor_id, epoch_ms(window_start) + 3600000 AS end_ms, temperature, event_ms, seq
FROM readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY temperature, event_ms, seq) = 1
