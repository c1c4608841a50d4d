-- Averages after every 10 readings, without outliers and with three readings carried over.
WITH RECURSIVE readings AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY seq) + 9) // 10 AS pane_no
    FROM readings
),
tens AS MATERIALIZED (
    SELECT sensor_id, window_start, pane_no, list(temperature ORDER BY seq) AS arrived
    FROM numbered
    GROUP BY ALL
    HAVING count(*) = 10
),
panes AS (
    SELECT sensor_id, window_start, 0::BIGINT AS pane_no, []::DOUBLE[] AS kept FROM tens WHERE pane_no = 1
    UNION ALL
    SELECT sensor_id, window_start, pane_no,
        list_filter(held, lambda t: abs(t - list_sort(held)[(len(held) + 1) // 2]) <= 5.25)
    FROM (
        SELECT t.*, list_concat(p.kept[greatest(len(p.kept) - 2, 1):], t.arrived) AS held
        FROM panes p JOIN tens t
            ON t.sensor_id = p.sensor_id AND t.window_start = p.window_start AND t.pane_no = p.pane_no + 1
    )
)
SELECT sensor_id, window_start, pane_no, len(kept) AS n_kept, list_avg(kept) AS avg_temperature
FROM panes
WHERE pane_no > 0
