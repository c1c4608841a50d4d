-- Events, and whether their user played a video.
SELECT seq, user_id, event_count, EXISTS (FROM video_plays p WHERE p.user_id = e.user_id) AS in_set
FROM user_events e
