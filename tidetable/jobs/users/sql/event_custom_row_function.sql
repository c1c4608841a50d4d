-- The parameters of viewed addresses.
WITH views AS (
    SELECT seq, list_filter(string_split(substr(detail, strpos(detail, '?') + 1), '&'), lambda p: p <> '')
        AS pieces
    FROM user_events
    WHERE event_kind = 'view' AND contains(detail, '?')
),
pieces AS (
    SELECT seq, generate_subscripts(pieces, 1)::INTEGER AS param_no, unnest(pieces) AS piece FROM views
)
SELECT seq, param_no, split_part(piece, '=', 1) AS param_name,
    CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS param_value
FROM pieces
