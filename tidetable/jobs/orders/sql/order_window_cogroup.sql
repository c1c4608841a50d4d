-- Both sides' values per order and 5-minute window.
WITH tagged AS (
    SELECT order_id, event_ms, true AS is_amount, amount, NULL::BIGINT AS item_id FROM order_amount_log
    UNION ALL
    SELECT order_id, event_ms, false, NULL, item_id FROM order_item_log
)
SELECT order_id, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start,
    count(*) FILTER (is_amount) AS n_amount_rows, count(*) FILTER (NOT is_amount) AS n_item_rows,
    coalesce(list(amount ORDER BY amount) FILTER (amount IS NOT NULL), []) AS amounts,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM tagged
WHERE order_id IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
