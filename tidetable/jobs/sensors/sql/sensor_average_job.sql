-- The average temperature per sensor and 15 seconds.
SELECT sensor_id, time_bucket(INTERVAL 15 SECOND, epoch_ms(event_ms)) AS window_start,
    count(*) AS n_readings, avg(temperature) AS avg_temperature
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
GROUP BY ALL
