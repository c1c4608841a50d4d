-- Panes that end on a logout, a second error in a row or 1024 bytes, found row by row.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT user_id, seq, event_kind, coalesce(strlen(detail), 0) AS size, coalesce(event_count, 0) AS amount,
        row_number() OVER arrival AS position,
        coalesce(lag(event_kind) OVER arrival = 'logout', false) AS follows_logout
    FROM user_events
    WHERE user_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY user_id ORDER BY seq)
),
walk AS (
    -- The pane is empty at a user's first row and after every logout.
    SELECT user_id, position - 1 AS position, seq, NULL::VARCHAR AS event_kind, NULL::VARCHAR AS reason,
        0::BIGINT AS n_rows, 0::BIGINT AS n_bytes, 0::BIGINT AS total
    FROM events
    WHERE position = 1 OR follows_logout
    UNION ALL
    SELECT e.user_id, e.position, e.seq, e.event_kind,
        CASE
            WHEN e.event_kind = 'logout' THEN 'marker'
            WHEN e.event_kind = 'error' AND w.event_kind = 'error' AND w.reason IS NULL THEN 'pattern'
            WHEN if(w.reason IS NULL, w.n_bytes, 0) + e.size >= 1024 THEN 'bytes'
        END,
        if(w.reason IS NULL, w.n_rows, 0) + 1,
        if(w.reason IS NULL, w.n_bytes, 0) + e.size,
        if(w.reason IS NULL, w.total, 0) + e.amount
    FROM walk w JOIN events e ON e.user_id = w.user_id AND e.position = w.position + 1
    WHERE w.reason IS DISTINCT FROM 'marker'
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS pane_no, seq AS last_seq,
    reason, n_rows, n_bytes, total
FROM walk
WHERE reason IS NOT NULL
