-- Amounts, and items from 2 minutes before to 1 minute after them.
SELECT a.order_id, amount, item_id
FROM order_amount_log a JOIN order_item_log i
    ON i.order_id = a.order_id AND i.event_ms - a.event_ms BETWEEN -120000 AND 60000
