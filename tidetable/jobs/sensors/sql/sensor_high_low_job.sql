-- The range of temperatures per sensor and 5 seconds.
SELECT sensor_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    epoch_ms(time_bucket(INTERVAL 5 SECOND, epoch_ms(event_ms))) + 5000 AS end_ms
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
GROUP BY ALL
