-- Amounts and items of one order and 5-minute window.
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
SELECT order_id, amount, item_id FROM amounts JOIN items USING (order_id, window_start)
