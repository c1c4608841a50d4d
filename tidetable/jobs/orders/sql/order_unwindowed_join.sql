-- Amounts and items of one order.
SELECT order_id, amount, item_id FROM order_amount_log JOIN order_item_log USING (order_id)
