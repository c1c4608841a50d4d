-- A full join within each order's sessions.
WITH tagged AS (
    SELECT order_id, event_ms, true AS is_amount, amount, NULL::BIGINT AS item_id FROM order_amount_log
    UNION ALL
    SELECT order_id, event_ms, false, NULL, item_id FROM order_item_log
),
pauses AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY order_id ORDER BY event_ms) AS pause_ms
    FROM tagged
    WHERE order_id IS NOT NULL AND event_ms IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 5000) OVER (PARTITION BY order_id ORDER BY event_ms) AS session_no
    FROM pauses
),
sessions AS (
    SELECT *, epoch_ms(min(event_ms) OVER session) AS session_start,
        epoch_ms(max(event_ms) OVER session + 5000) AS session_end
    FROM numbered
    WINDOW session AS (PARTITION BY order_id, session_no)
)
SELECT order_id, session_start, session_end,
    if(a.event_ms IS NULL, 0.0, a.amount) AS amount, if(i.event_ms IS NULL, 0, i.item_id) AS item_id,
    CASE WHEN i.event_ms IS NULL THEN 'amount_only' WHEN a.event_ms IS NULL THEN 'item_only' ELSE 'both' END
        AS sides
FROM (FROM sessions WHERE is_amount) a
FULL JOIN (FROM sessions WHERE NOT is_amount) i USING (order_id, session_start, session_end)
