-- uses: current_rows
WITH o AS (
    SELECT true AS staged, * FROM staged_observations
    UNION ALL SELECT false, * FROM raw_buoy_observations
),
f AS (
    SELECT true AS staged, * FROM staged_forecasts
    UNION ALL SELECT false, * FROM raw_marine_forecasts
),
tests (number, model, test_name) AS (
    VALUES (1, 'stg_buoy_observations', 'not_null_station_id'),
        (2, 'stg_buoy_observations', 'not_null_timestamp'),
        (3, 'stg_buoy_observations', 'accepted_steepness'),
        (4, 'stg_buoy_observations', 'unique_key'),
        (5, 'stg_marine_forecasts', 'not_null_forecast_issued_at'),
        (6, 'stg_marine_forecasts', 'not_null_valid_time'),
        (7, 'stg_marine_forecasts', 'unique_key')
),
offenders (number, staged) AS (
    SELECT 1, staged FROM o WHERE station_id IS NULL
    UNION ALL SELECT 2, staged FROM o WHERE timestamp IS NULL
    UNION ALL SELECT 3, staged FROM o
        WHERE steepness NOT IN ('SWELL', 'AVERAGE', 'STEEP', 'VERY_STEEP') GROUP BY staged, steepness
    UNION ALL SELECT 4, staged FROM o GROUP BY staged, station_id, timestamp HAVING count(*) > 1
    UNION ALL SELECT 5, staged FROM f WHERE forecast_issued_at IS NULL
    UNION ALL SELECT 6, staged FROM f WHERE valid_time IS NULL
    UNION ALL SELECT 7, staged FROM f
        GROUP BY staged, latitude, longitude, forecast_issued_at, valid_time HAVING count(*) > 1
)
SELECT model, test_name, count(*) FILTER (staged) AS failures, failures = 0 AS passed,
    count(*) FILTER (NOT staged) AS raw_failures
FROM tests LEFT JOIN offenders USING (number)
GROUP BY model, test_name
