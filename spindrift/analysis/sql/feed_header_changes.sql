-- uses: feed_lines
SELECT station_id, feed, pulled_at, previous_pulled_at,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN header IF NOT list_contains(previous, name)])), ','), '') AS added,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN previous IF NOT list_contains(header, name)])), ','), '') AS removed
FROM (
    SELECT *, lag(pulled_at) OVER by_pull AS previous_pulled_at, lag(header) OVER by_pull AS previous
    FROM feed_responses
    WHERE http_status = 200 AND list_has_all(header, ['YY', 'MM', 'DD', 'hh', 'mm'])
    WINDOW by_pull AS (PARTITION BY station_id, feed ORDER BY pulled_at)
)
WHERE header <> previous
