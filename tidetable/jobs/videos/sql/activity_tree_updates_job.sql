-- The trees after every hour of arrivals, built anew each time, compared with those of the hour before.
WITH RECURSIVE plays AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_ts) AS batch_no
    FROM (
        SELECT DISTINCT play_id, from_play_id, greatest(watch_ms, 0) AS watch_ms,
            time_bucket(INTERVAL 1 HOUR, arrival_ts AT TIME ZONE 'UTC') AS batch_ts
        FROM video_plays
    )
),
batches AS (
    SELECT DISTINCT batch_no, batch_ts FROM plays
),
members AS (
    SELECT b.batch_no, p.play_id AS root_play_id, p.play_id, 0::BIGINT AS depth, p.watch_ms
    FROM plays p LEFT JOIN plays parent ON parent.play_id = p.from_play_id
    JOIN batches b ON p.batch_no <= b.batch_no AND (b.batch_no < parent.batch_no) IS NOT FALSE
    UNION ALL
    SELECT m.batch_no, m.root_play_id, p.play_id, m.depth + 1, p.watch_ms
    FROM members m JOIN plays p ON p.from_play_id = m.play_id AND p.batch_no <= m.batch_no
),
trees AS (
    SELECT batch_no, root_play_id, count(*) AS tree_size, max(depth) AS max_depth, sum(watch_ms)::BIGINT AS watched_ms
    FROM members
    GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE (batch_no + 1 AS batch_no) FROM trees
),
changes AS (
    SELECT *, 1 AS sign FROM (FROM trees EXCEPT FROM earlier)
    UNION ALL
    SELECT *, -1 FROM (FROM earlier EXCEPT FROM trees)
)
SELECT batch_ts, root_play_id, tree_size, max_depth, watched_ms, sign FROM changes JOIN batches USING (batch_no)
