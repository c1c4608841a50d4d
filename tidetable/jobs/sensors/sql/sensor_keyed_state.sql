-- Each window's high against the sensor's earlier ones.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
highs AS (
    SELECT sensor_id, window_start, max(temperature) AS high FROM readings GROUP BY ALL
)
SELECT sensor_id, window_start, row_number() OVER series AS window_no, high AS max_temperature,
    lag(high) OVER series AS previous_max, max(high) OVER series AS record_max,
    coalesce(high > max(high) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS is_record
FROM highs
WINDOW series AS (PARTITION BY sensor_id ORDER BY window_start)
