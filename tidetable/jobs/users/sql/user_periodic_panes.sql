-- Each user's increment and running total per minute of arrival.
WITH panes AS (
    SELECT user_id, time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE
        AS fire_ts,
        sum(coalesce(event_count, 0))::BIGINT AS pane_total
    FROM user_events
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(pane_total) OVER (PARTITION BY user_id ORDER BY fire_ts))::BIGINT AS running_total
FROM panes
