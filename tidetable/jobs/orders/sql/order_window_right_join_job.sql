-- The window join, and items without an amount.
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
SELECT order_id, if(amounts.event_ms IS NULL, 0.0, amount) AS amount, item_id
FROM items LEFT JOIN amounts USING (order_id, window_start)
