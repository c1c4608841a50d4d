-- Per ad, the sessions that showed it and those that watched 5 seconds or less.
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
),
shown AS (
    SELECT ad_id, sum(greatest(ad_watch_ms, 0)) AS ad_ms
    FROM numbered
    WHERE ad_id IS NOT NULL
    GROUP BY user_id, video_id, session_no, ad_id
)
SELECT ad_id, count(*) AS n_sessions, count(*) FILTER (ad_ms <= 5000) AS n_short,
    n_short * 2 > n_sessions AS unpopular
FROM shown
GROUP BY ad_id
