-- The interval join, and amounts without an item.
SELECT a.order_id, amount, if(i.event_ms IS NULL, 0, item_id) AS item_id
FROM order_amount_log a LEFT JOIN order_item_log i
    ON i.order_id = a.order_id AND i.event_ms - a.event_ms BETWEEN -120000 AND 60000
WHERE a.event_ms IS NOT NULL
