-- Plays, viewers and viewing time per video, ad and age band.
SELECT video_id, ad_id, coalesce(age_band, 'unknown') AS age_band, count(*) AS n_plays,
    count(DISTINCT user_id) AS n_viewers, sum(greatest(watch_ms, 0))::BIGINT AS watched_ms,
    sum(greatest(ad_watch_ms, 0))::BIGINT AS ad_ms
FROM (SELECT DISTINCT * FROM video_plays) LEFT JOIN user_directory USING (user_id)
WHERE video_id IS NOT NULL
GROUP BY 1, 2, 3
