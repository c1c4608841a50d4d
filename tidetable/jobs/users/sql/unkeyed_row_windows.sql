-- After every 10 events, the total of the last 20.
SELECT row_number() OVER recent // 10 AS window_no, seq AS last_seq,
    count(*) OVER recent AS n_rows, (sum(coalesce(event_count, 0)) OVER recent)::BIGINT AS total
FROM user_events
WINDOW recent AS (ORDER BY seq ROWS 19 PRECEDING)
QUALIFY row_number() OVER recent % 10 = 0
