-- The median and the most frequent temperature per sensor and minute.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id, window_start, temperature) AS frequency FROM readings
)
SELECT sensor_id, window_start, count(*) AS n_readings, median(temperature) AS median_temperature,
    first(temperature ORDER BY frequency DESC, temperature) AS mode_temperature
FROM counted
GROUP BY ALL
