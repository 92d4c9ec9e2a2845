WITH o AS (
    SELECT 'observations' AS source, station_id, timestamp,
        count(*) AS raw_rows, max(_loaded_at) AS last_loaded_at
    FROM raw_buoy_observations GROUP BY station_id, timestamp
),
f AS (
    SELECT 'forecasts' AS source, latitude, longitude, forecast_issued_at, valid_time,
        count(*) AS raw_rows, max(_loaded_at) AS last_loaded_at
    FROM raw_marine_forecasts GROUP BY latitude, longitude, forecast_issued_at, valid_time
),
failures AS (
    SELECT 'station_id' AS failed_column, * FROM o WHERE station_id IS NULL
    UNION ALL BY NAME SELECT 'timestamp' AS failed_column, * FROM o WHERE timestamp IS NULL
    UNION ALL BY NAME
    SELECT 'forecast_issued_at' AS failed_column, * FROM f WHERE forecast_issued_at IS NULL
    UNION ALL BY NAME SELECT 'valid_time' AS failed_column, * FROM f WHERE valid_time IS NULL
)
SELECT source, failed_column,
    station_id, timestamp, latitude, longitude, forecast_issued_at, valid_time,
    raw_rows, last_loaded_at
FROM failures
