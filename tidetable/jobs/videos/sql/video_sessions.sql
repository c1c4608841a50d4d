-- Viewing sessions per user and video.
WITH plays AS (
    SELECT *, epoch_us(start_ts) AS start_us,
        start_us - lag(start_us) OVER (PARTITION BY user_id, video_id ORDER BY start_ts) AS pause_us
    FROM (SELECT DISTINCT * FROM video_plays)
    WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND start_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (PARTITION BY user_id, video_id ORDER BY start_ts)
        AS session_no
    FROM plays
)
SELECT user_id, video_id, make_timestamp(min(start_us)) AS session_start,
    make_timestamp(max(start_us) + 1800000000) AS session_end, count(*) AS n_plays,
    sum(greatest(watch_ms, 0))::BIGINT AS watched_ms, list_sort(list_distinct(list(ad_id))) AS ad_ids
FROM numbered
GROUP BY user_id, video_id, session_no
