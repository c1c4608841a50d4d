-- Tumbling and sliding averages by time of arrival.
WITH readings AS (
    SELECT sensor_id, temperature, arrival_ts AT TIME ZONE 'UTC' AS clock
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND isfinite(temperature)
),
assigned AS (
    SELECT *, 'tumbling' AS window_kind, time_bucket(INTERVAL 1 SECOND, clock) AS window_start FROM readings
    UNION ALL
    SELECT *, 'sliding', time_bucket(INTERVAL 15 MINUTE, clock) - to_minutes(unnest([0, 15, 30, 45]))
    FROM readings
)
SELECT window_kind, sensor_id, window_start, count(*) AS n_readings, avg(temperature) AS avg_temperature
FROM assigned
GROUP BY ALL
