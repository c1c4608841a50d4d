-- Readings more than 2 degrees from the previous such one in their minute.
WITH RECURSIVE readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
alerts AS (
    SELECT sensor_id, window_start, 0::BIGINT AS pane_no, min(seq) AS seq,
        arg_min(temperature, seq) AS temperature
    FROM readings
    GROUP BY sensor_id, window_start
    UNION ALL
    SELECT sensor_id, window_start, pane_no + 1, min(r.seq), arg_min(r.temperature, r.seq)
    FROM alerts a JOIN readings r USING (sensor_id, window_start)
    WHERE r.seq > a.seq AND abs(r.temperature - a.temperature) > 2
    GROUP BY sensor_id, window_start, pane_no
)
SELECT * FROM alerts WHERE pane_no > 0
