-- Readings in buckets that widen with age.
WITH readings AS (
    SELECT *, epoch_ms(TIMESTAMP '2024-03-02') - event_ms AS age_ms,
        CASE WHEN age_ms <= 86400000 THEN 10 WHEN age_ms <= 172800000 THEN 300 ELSE 3600 END AS width_s
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
)
SELECT sensor_id, time_bucket(to_seconds(width_s), epoch_ms(event_ms)) AS bucket_start, width_s,
    count(*) AS n_readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(temperature) AS avg_temperature
FROM readings
GROUP BY ALL
