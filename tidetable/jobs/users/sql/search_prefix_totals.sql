-- Searches and counts per prefix of the search term.
WITH searches AS (
    SELECT trim(lower(detail), ' ') AS term, event_count FROM user_events WHERE event_kind = 'search'
),
expanded AS (
    SELECT *, unnest(generate_series(1, length(term))) AS n_characters FROM searches
)
SELECT left(term, n_characters) AS prefix, count(*) AS n_searches,
    sum(coalesce(event_count, 0))::BIGINT AS total
FROM expanded
GROUP BY ALL
