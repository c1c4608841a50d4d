-- The window join, marked by whether a row of its day arrived from March on.
WITH amounts AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM order_amount_log
    WHERE event_ms IS NOT NULL
),
items AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start
    FROM order_item_log
    WHERE event_ms IS NOT NULL
),
replaced AS (
    SELECT window_start::DATE AS day
    FROM (FROM amounts UNION ALL BY NAME FROM items)
    WHERE arrival_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
SELECT window_start::DATE AS event_date, order_id, amount, item_id,
    if(window_start::DATE IN (SELECT day FROM replaced), 'backfill', 'stream') AS origin
FROM amounts JOIN items USING (order_id, window_start)
