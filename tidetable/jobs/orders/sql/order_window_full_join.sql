-- The window join, and the unmatched rows of both logs.
WITH amounts AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM order_amount_log
    WHERE event_ms IS NOT NULL
),
items AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM order_item_log
    WHERE event_ms IS NOT NULL
)
SELECT order_id, if(amounts.event_ms IS NULL, 0.0, amount) AS amount,
    if(items.event_ms IS NULL, 0, item_id) AS item_id
FROM amounts FULL JOIN items USING (order_id, window_start)
