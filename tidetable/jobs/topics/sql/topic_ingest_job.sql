-- The good lines of all user updates.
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
)
SELECT partition_no, offset_no, line_no, id, user_name FROM pieces WHERE is_good
