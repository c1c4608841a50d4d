-- Each minute's range, and again for each alert that it raises.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
ranges AS (
    SELECT sensor_id, window_start, min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM readings
    GROUP BY ALL
)
SELECT 'main' AS output_tag, * FROM ranges
UNION ALL
SELECT 'hot', * FROM ranges WHERE max_temperature > 80
UNION ALL
SELECT 'swing', * FROM ranges WHERE max_temperature - min_temperature > 5.25
