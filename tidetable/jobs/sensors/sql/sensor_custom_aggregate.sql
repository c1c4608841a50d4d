-- The mean of the three highest temperatures per sensor and hour.
SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, epoch_ms(event_ms)) AS window_start,
    count(*) AS n_readings, list_avg(max(temperature, 3)) AS peak_mean
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
GROUP BY ALL
