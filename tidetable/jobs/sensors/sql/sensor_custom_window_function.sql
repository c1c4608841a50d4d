-- Strictly rising runs of at least three readings within a minute.
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
steps AS (
    SELECT *, temperature <= lag(temperature) OVER in_time AS breaks_run
    FROM readings
    WINDOW in_time AS (PARTITION BY sensor_id, window_start ORDER BY event_ms, seq)
),
runs AS (
    SELECT *, count(*) FILTER (breaks_run) OVER in_time AS run_no
    FROM steps
    WINDOW in_time AS (PARTITION BY sensor_id, window_start ORDER BY event_ms, seq)
)
SELECT sensor_id, window_start, arg_min(seq, temperature) AS first_seq, count(*) AS n_readings,
    min(temperature) AS first_temperature, max(temperature) AS last_temperature
FROM runs
GROUP BY sensor_id, window_start, run_no
HAVING count(*) >= 3
