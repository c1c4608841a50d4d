-- All traffic per 10 seconds.
SELECT time_bucket(INTERVAL 10 SECOND, epoch_ms(event_ms)) AS window_start,
    count(*) AS n_rows, sum(coalesce(event_count, 0))::BIGINT AS total
FROM user_events
WHERE event_ms IS NOT NULL
GROUP BY ALL
