-- The range of each sliding window's ten newest readings, and the readings that entered no window.
WITH readings AS (
    SELECT *, epoch_ms(time_bucket(INTERVAL 10 SECOND, epoch_ms(event_ms))) AS last_start_ms,
        time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') AS batch_ts
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
watermarks AS (
    SELECT batch_ts,
        max(max(event_ms)) OVER (ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000 AS mark_ms
    FROM readings
    GROUP BY batch_ts
),
entered AS (
    SELECT sensor_id, last_start_ms - back_ms AS start_ms, seq, event_ms, temperature
    FROM readings JOIN watermarks USING (batch_ts), range(0, 60000, 10000) steps(back_ms)
    WHERE (last_start_ms - back_ms + 60000 <= mark_ms) IS NOT TRUE
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id, start_ms) AS n_readings FROM entered
    QUALIFY row_number() OVER (PARTITION BY sensor_id, start_ms ORDER BY seq DESC) <= 10
),
stepped AS (
    SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id, start_ms ORDER BY event_ms, seq)) AS step
    FROM kept
)
SELECT 'main' AS output_tag, sensor_id, epoch_ms(start_ms) AS window_start, max(seq) AS seq, n_readings,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(step) AS max_step
FROM stepped
GROUP BY sensor_id, start_ms, n_readings
UNION ALL
SELECT 'late', sensor_id, NULL, seq, NULL, NULL, NULL, NULL
FROM readings JOIN watermarks USING (batch_ts)
WHERE last_start_ms + 60000 <= mark_ms
