-- Amounts and items of one order, once for each 2-minute window they share.
WITH amounts AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) - to_minutes(unnest([0, 1])) AS window_start
    FROM order_amount_log
    WHERE event_ms IS NOT NULL
),
items AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, epoch_ms(event_ms)) - to_minutes(unnest([0, 1])) AS window_start
    FROM order_item_log
    WHERE event_ms IS NOT NULL
)
SELECT window_start, order_id, amount, item_id FROM amounts JOIN items USING (order_id, window_start)
