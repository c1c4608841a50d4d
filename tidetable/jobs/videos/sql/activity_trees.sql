-- Root, depth and tree size of each play, found by descending from the roots.
WITH RECURSIVE plays AS MATERIALIZED (
    SELECT DISTINCT play_id, from_play_id FROM video_plays
),
descent AS (
    SELECT play_id, play_id AS root_play_id, 0::BIGINT AS depth
    FROM plays child ANTI JOIN plays parent ON parent.play_id = child.from_play_id
    UNION ALL
    SELECT plays.play_id, root_play_id, depth + 1 FROM descent JOIN plays ON from_play_id = descent.play_id
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY root_play_id) AS tree_size FROM descent
)
SELECT play_id, root_play_id, depth, tree_size FROM plays LEFT JOIN sized USING (play_id)
