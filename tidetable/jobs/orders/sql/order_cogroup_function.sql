-- The n-th amount and the n-th item of each order and 5-minute window.
WITH amounts AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start,
        row_number() OVER (PARTITION BY order_id, window_start ORDER BY event_ms, amount NULLS LAST)
            AS pair_no
    FROM order_amount_log
    WHERE order_id IS NOT NULL AND event_ms IS NOT NULL
),
items AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start,
        row_number() OVER (PARTITION BY order_id, window_start ORDER BY event_ms, item_id NULLS LAST)
            AS pair_no
    FROM order_item_log
    WHERE order_id IS NOT NULL AND event_ms IS NOT NULL
)
SELECT order_id, window_start, pair_no,
    if(amounts.event_ms IS NULL, 0.0, amount) AS amount, if(items.event_ms IS NULL, 0, item_id) AS item_id
FROM amounts FULL JOIN items USING (order_id, window_start, pair_no)
