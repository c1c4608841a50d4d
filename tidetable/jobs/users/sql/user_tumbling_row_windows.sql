-- A total for every 100 events of a user.
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY seq) + 99) // 100 AS window_no
    FROM user_events
    WHERE user_id IS NOT NULL
)
SELECT user_id, window_no, min(seq) AS first_seq, max(seq) AS last_seq,
    sum(coalesce(event_count, 0))::BIGINT AS total
FROM numbered
GROUP BY ALL
HAVING count(*) = 100
