-- The latest update of each user, or else their directory entry.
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
latest AS (
    SELECT id, user_name
    FROM pieces
    WHERE is_good
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY broker_ts DESC, partition_no DESC, offset_no DESC, line_no DESC
    ) = 1
)
SELECT id, user_name, 'topic' AS origin FROM latest
UNION ALL
SELECT user_id::DECIMAL(20, 0), user_name, 'directory' FROM user_directory ANTI JOIN latest ON id = user_id
