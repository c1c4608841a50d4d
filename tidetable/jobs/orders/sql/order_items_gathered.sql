-- The items of each order, in event order.
SELECT order_id, count(*) AS n_items, list(item_id ORDER BY event_ms NULLS LAST, item_id) AS item_ids
FROM order_item_log
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY order_id
