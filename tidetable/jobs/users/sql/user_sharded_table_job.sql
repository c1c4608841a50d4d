-- Each user and their shard.
SELECT user_id, user_name, ((user_id % 3 + 3) % 3)::INTEGER AS shard FROM user_directory
