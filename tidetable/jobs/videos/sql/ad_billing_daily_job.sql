-- Each advertiser's views, viewing time and charge per day.
SELECT advertiser_id, (start_ts AT TIME ZONE 'UTC')::DATE AS bill_date, count(*) AS n_views,
    sum(ad_watch_ms)::BIGINT AS ad_ms,
    sum(coalesce(price_per_view, 0) + coalesce(price_per_second, 0) * (ad_watch_ms // 1000))::DECIMAL(24, 4)
        AS charge
FROM (SELECT DISTINCT * FROM video_plays) JOIN ad_rates USING (ad_id)
WHERE start_ts IS NOT NULL AND ad_watch_ms >= 0
GROUP BY ALL
