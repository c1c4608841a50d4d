-- Messages and bytes per topic and 2 minutes of broker time.
SELECT topic, time_bucket(INTERVAL 2 MINUTE, broker_ts AT TIME ZONE 'UTC') AS window_start,
    count(*) AS n_messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM topic_messages)
GROUP BY ALL
