-- The interval join's pairs, totalled per item and hour of the amount.
SELECT item_id, time_bucket(INTERVAL 1 HOUR, epoch_ms(a.event_ms)) AS hour_start, count(*) AS n_pairs,
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0.0) AS paid_total
FROM order_amount_log a JOIN order_item_log i
    ON i.order_id = a.order_id AND i.event_ms - a.event_ms BETWEEN -120000 AND 60000
WHERE item_id IS NOT NULL
GROUP BY ALL
