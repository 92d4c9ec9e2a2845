-- Each key's latest load; `observations` and `forecasts` leave out keys with a null.
staged_observations AS (
    SELECT * FROM raw_buoy_observations
    QUALIFY row_number() OVER (
        PARTITION BY station_id, timestamp ORDER BY _loaded_at DESC, _row_no DESC) = 1
),
staged_forecasts AS (
    SELECT * FROM raw_marine_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, forecast_issued_at, valid_time
        ORDER BY _loaded_at DESC, _row_no DESC) = 1
),
observations AS (
    SELECT * EXCLUDE (_loaded_at, _row_no) FROM staged_observations
    WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
),
forecasts AS (
    SELECT * EXCLUDE (_loaded_at, _row_no) FROM staged_forecasts
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND forecast_issued_at IS NOT NULL AND valid_time IS NOT NULL
)
