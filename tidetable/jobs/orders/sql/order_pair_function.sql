-- The delay between each known amount and the known items of its order within the interval.
SELECT order_id, amount, item_id, a.event_ms AS amount_ms, i.event_ms AS item_ms,
    i.event_ms - a.event_ms AS delay_ms, epoch_ms(greatest(a.event_ms, i.event_ms)) AS pair_ts
FROM order_amount_log a JOIN order_item_log i USING (order_id)
WHERE i.event_ms - a.event_ms BETWEEN -120000 AND 60000 AND amount IS NOT NULL AND item_id IS NOT NULL
