-- Stretches of more than 10 km, found one after another, and their top speed.
WITH RECURSIVE reports AS MATERIALIZED (
    FROM vehicle_reports WHERE vehicle_id IS NOT NULL AND isfinite(distance_m)
),
firings AS (
    SELECT vehicle_id, 0::BIGINT AS stretch_no, NULL::BIGINT AS after_seq, min(seq) - 1 AS seq,
        arg_min(distance_m, seq) AS distance_m
    FROM reports
    GROUP BY vehicle_id
    UNION ALL
    SELECT f.vehicle_id, f.stretch_no + 1, f.seq, min(r.seq), arg_min(r.distance_m, r.seq)
    FROM firings f JOIN reports r
        ON r.vehicle_id = f.vehicle_id AND r.seq > f.seq AND r.distance_m - f.distance_m > 10000
    GROUP BY f.vehicle_id, f.stretch_no, f.seq
)
SELECT f.vehicle_id, f.stretch_no, f.seq, f.distance_m, count(*) AS n_reports,
    max(speed) FILTER (isfinite(speed)) AS top_speed
FROM firings f JOIN reports r ON r.vehicle_id = f.vehicle_id AND r.seq > f.after_seq AND r.seq <= f.seq
GROUP BY ALL
