WITH per_load AS (
    SELECT station_id, timestamp, _loaded_at,
        struct_pack(*COLUMNS(* EXCLUDE (station_id, timestamp, _loaded_at, _row_no))) AS measures
    FROM raw_buoy_observations
    WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, timestamp, _loaded_at ORDER BY _row_no DESC) = 1
),
compared AS (
    SELECT *, measures IS DISTINCT FROM lag(measures) OVER by_load AS is_new FROM per_load
    WINDOW by_load AS (PARTITION BY station_id, timestamp ORDER BY _loaded_at)
),
versions AS (
    SELECT station_id, timestamp, version_no, measures,
        min(_loaded_at) AS known_from, count(*) AS loads
    FROM (
        SELECT *, count(*) FILTER (is_new) OVER by_load AS version_no FROM compared
        WINDOW by_load AS (PARTITION BY station_id, timestamp ORDER BY _loaded_at)
    )
    GROUP BY ALL
)
SELECT station_id, timestamp, version_no, known_from,
    lead(known_from) OVER (PARTITION BY station_id, timestamp ORDER BY version_no) AS known_until,
    loads, measures.*
FROM versions
