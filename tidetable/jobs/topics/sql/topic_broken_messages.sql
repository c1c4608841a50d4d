-- The verdict on every block of 100 user updates.
WITH messages AS (
    SELECT DISTINCT *, string_split(coalesce(payload, ''), chr(10)) AS lines
    FROM topic_messages
    WHERE topic = 'user_updates'
),
split AS (
    SELECT partition_no, offset_no, broker_ts, generate_subscripts(lines, 1)::INTEGER AS line_no,
        unnest(lines) AS piece
    FROM messages
),
pieces AS (
    SELECT *, if(json_valid(piece), piece, '{}') AS object, object ->> 'name' AS user_name,
        try_cast(object ->> 'id' AS DECIMAL(20, 0)) AS id,
        coalesce(json_type(object, 'id') = 'UBIGINT', false)
            AND coalesce(json_type(object, 'name'), 'NULL') IN ('VARCHAR', 'NULL') AS is_good
    FROM split
),
judged AS (
    SELECT partition_no,
        (row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) + 99) // 100 AS block_no,
        bool_or(NOT is_good AND trim(piece, ' ') <> '') AS is_broken, count(*) FILTER (is_good) AS n_good
    FROM pieces
    GROUP BY partition_no, offset_no
)
SELECT partition_no, block_no, count(*) AS n_messages, count(*) FILTER (is_broken) AS n_broken,
    n_broken <= 5 AS accepted, if(accepted, sum(n_good), 0)::BIGINT AS n_rows_loaded
FROM judged
GROUP BY partition_no, block_no
