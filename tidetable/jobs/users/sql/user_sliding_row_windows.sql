-- After every 10 events of a user, the total of the last 100.
SELECT user_id, row_number() OVER recent // 10 AS window_no, seq AS last_seq,
    count(*) OVER recent AS n_rows, (sum(coalesce(event_count, 0)) OVER recent)::BIGINT AS total
FROM user_events
WHERE user_id IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY seq ROWS 99 PRECEDING)
QUALIFY row_number() OVER recent % 10 = 0
