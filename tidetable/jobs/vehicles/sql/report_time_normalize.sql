-- Report times that are written back exactly as they were given, in all their forms.
WITH parsed AS (
    SELECT seq, try_strptime(report_time, '%Y-%m-%d %H:%M') AS candidate,
        CASE WHEN strftime(candidate, '%Y-%m-%d %H:%M') = report_time AND year(candidate) >= 1970
            THEN candidate END AS event_ts
    FROM vehicle_reports
)
SELECT seq, event_ts, epoch_ms(event_ts) AS event_ms, strftime(event_ts, '%Y-%m-%d %H:%M') AS minute_label,
    (year(event_ts) * 100 + month(event_ts))::INTEGER AS event_month
FROM parsed
