-- The window join, and amounts without an item.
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
SELECT order_id, amount, if(items.event_ms IS NULL, 0, item_id) AS item_id
FROM amounts LEFT JOIN items USING (order_id, window_start)
