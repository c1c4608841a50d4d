-- Plays, viewers and viewing time per UTC day and video.
SELECT (start_ts AT TIME ZONE 'UTC')::DATE AS play_date, video_id, count(*) AS n_plays,
    count(DISTINCT user_id) AS n_viewers, coalesce(sum(watch_ms) FILTER (watch_ms >= 0), 0)::BIGINT AS watched_ms,
    avg(watch_ms) FILTER (watch_ms >= 0) AS avg_watch_ms
FROM (SELECT DISTINCT * FROM video_plays WHERE video_id IS NOT NULL AND start_ts IS NOT NULL)
GROUP BY ALL
