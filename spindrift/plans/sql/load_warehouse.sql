-- uses: snapshot_rows
WITH o AS (
    SELECT station_id, timestamp FROM raw_buoy_observations
    UNION ALL SELECT station_id, timestamp FROM observation_records
),
f AS (
    SELECT latitude, longitude, forecast_issued_at, valid_time FROM raw_marine_forecasts
    UNION ALL SELECT latitude, longitude, forecast_issued_at, valid_time FROM forecast_records
)
SELECT (SELECT count(*) FROM observation_records) AS buoy_rows_loaded,
    (SELECT count(*) FROM forecast_records) AS forecast_rows_loaded,
    (SELECT count(*) FROM o) AS raw_observation_rows,
    (SELECT count(*) FROM f) AS raw_forecast_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM o)) AS condition_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM f)) AS staged_forecast_rows,
    (SELECT min(timestamp) FROM o) AS earliest,
    (SELECT max(timestamp) FROM o) AS latest
