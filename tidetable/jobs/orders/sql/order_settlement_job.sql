-- Each window's amounts shared among its items, and the rows that came after it had closed.
WITH logged AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start,
        time_bucket(INTERVAL 1 MINUTE, arrival_ts AT TIME ZONE 'UTC') AS batch_ts
    FROM (
        SELECT *, 'amount' AS side FROM order_amount_log
        UNION ALL BY NAME
        SELECT *, 'item' AS side FROM order_item_log
    )
    WHERE order_id IS NOT NULL AND event_ms IS NOT NULL
),
reached AS (
    SELECT batch_ts, max(max(event_ms) FILTER (side = 'amount')) OVER earlier AS amounts_ms,
        max(max(event_ms) FILTER (side = 'item')) OVER earlier AS items_ms
    FROM logged
    GROUP BY batch_ts
    WINDOW earlier AS (ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT *, epoch_ms(window_start) + 305000 AS due_ms,
        (due_ms <= amounts_ms AND due_ms <= items_ms) IS TRUE AS is_late
    FROM logged JOIN reached USING (batch_ts)
),
sums AS (
    SELECT order_id, window_start, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS paid,
        count(*) FILTER (side = 'item') AS n_items
    FROM judged WHERE NOT is_late GROUP BY ALL
),
items AS (
    SELECT order_id, window_start, item_id, count(*) AS n_rows
    FROM judged WHERE side = 'item' AND NOT is_late GROUP BY ALL
)
SELECT 'main' AS output_tag, order_id, window_start, if(n_items = 0, 0, item_id) AS item_id,
    if(n_items = 0, paid, paid / n_items * n_rows) AS amount, NULL::BIGINT AS event_ms
FROM sums LEFT JOIN items USING (order_id, window_start)
UNION ALL
SELECT 'late_' || side, order_id, window_start, item_id, amount, event_ms FROM judged WHERE is_late
