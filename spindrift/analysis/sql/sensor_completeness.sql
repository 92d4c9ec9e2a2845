-- uses: current_rows
SELECT station_id, date_trunc('month', timestamp)::DATE AS observed_month, measure_name,
    count(*) AS observations, count(*) FILTER (is_filled) AS filled,
    filled / count(*) AS filled_share, max(timestamp) FILTER (is_filled) AS last_filled_at
FROM (
    UNPIVOT (
        SELECT station_id, timestamp, COLUMNS(* EXCLUDE (station_id, timestamp)) IS NOT NULL
        FROM observations
    )
    ON COLUMNS(* EXCLUDE (station_id, timestamp)) INTO NAME measure_name VALUE is_filled
)
GROUP BY station_id, observed_month, measure_name
