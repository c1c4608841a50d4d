-- Each viewer's plays, merged where they overlap or touch.
WITH plays AS (
    SELECT user_id, watch_ms, epoch_us(start_ts) AS start_us, start_us + watch_ms::BIGINT * 1000 AS end_us,
        start_us > max(end_us) OVER (
            PARTITION BY user_id ORDER BY start_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS follows_gap
    FROM (SELECT DISTINCT * FROM video_plays)
    WHERE user_id IS NOT NULL AND start_ts IS NOT NULL AND watch_ms > 0
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY start_us) AS window_no
        FROM plays
)
SELECT user_id, make_timestamp(min(start_us)) AS window_start, make_timestamp(max(end_us)) AS window_end,
    count(*) AS n_plays, sum(watch_ms)::BIGINT AS watched_ms
FROM numbered
GROUP BY user_id, window_no
