-- The average over an hour, every 15 minutes.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, epoch_ms(event_ms)) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
)
SELECT sensor_id, window_start, count(*) AS n_readings, avg(temperature) AS avg_temperature
FROM readings
GROUP BY ALL
