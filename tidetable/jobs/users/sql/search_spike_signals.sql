-- The windows in which a search term starts and stops spiking.
WITH counts AS (
    SELECT trim(lower(detail), ' ') AS term,
        time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_ms)) AS window_start,
        count(*) AS n
    FROM user_events
    WHERE event_kind = 'search' AND event_ms IS NOT NULL AND term <> ''
    GROUP BY ALL
),
padded AS (
    SELECT term, window_start, sum(n) AS n
    FROM (FROM counts UNION ALL SELECT term, window_start + INTERVAL 5 MINUTE, 0 FROM counts)
    GROUP BY ALL
),
baselines AS (
    SELECT *, coalesce(sum(n) OVER baseline, 0) AS summed, coalesce(sum(n * n) OVER baseline, 0) AS squares
    FROM padded
    WINDOW baseline AS (
        PARTITION BY term ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
    )
),
judged AS (
    SELECT *, n >= 5 AND 12 * n > summed
        AND (12 * n - summed) * (12 * n - summed) > 9 * (12 * squares - summed * summed) AS spikes
    FROM baselines
)
SELECT term, window_start, if(spikes, 'start', 'stop') AS signal, n::BIGINT AS n_searches
FROM judged
QUALIFY spikes <> lag(spikes, 1, false) OVER (PARTITION BY term ORDER BY window_start)
