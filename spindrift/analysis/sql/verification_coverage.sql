-- uses: current_rows, pairs
WITH sites AS (
    SELECT latitude, longitude, count(DISTINCT station_id) AS stations, max(timestamp) AS last_seen
    FROM buoy_stations LEFT JOIN observations USING (station_id) GROUP BY ALL
),
states AS (
    SELECT latitude, longitude, coalesce(stations, 0) AS stations,
        CASE WHEN paired THEN 'verified' WHEN last_seen IS NULL THEN 'never_observed'
            WHEN valid_time > last_seen THEN 'pending' ELSE 'in_gap' END AS state
    FROM forecasts
    LEFT JOIN sites USING (latitude, longitude)
    LEFT JOIN (SELECT DISTINCT latitude, longitude, valid_time, true AS paired FROM all_pairs)
        USING (latitude, longitude, valid_time)
)
SELECT latitude, longitude, stations, count(*) AS forecasts,
    count(*) FILTER (state = 'verified') AS verified,
    count(*) FILTER (state = 'never_observed') AS never_observed,
    count(*) FILTER (state = 'pending') AS pending,
    count(*) FILTER (state = 'in_gap') AS in_gap
FROM states GROUP BY ALL
