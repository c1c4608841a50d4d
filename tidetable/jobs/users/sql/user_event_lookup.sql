-- Events with their directory entry.
SELECT seq, e.user_id, event_ms, event_count, d.user_id IS NOT NULL AS listed, user_name, age_band
FROM user_events e LEFT JOIN user_directory d ON d.user_id = e.user_id
