-- Forecasts beside the observations of their point and hour. Needs current_rows.
mart_pairs AS (
    SELECT f.* EXCLUDE (_loaded_at, _row_no), o.* EXCLUDE (timestamp), s.coast,
        o.timestamp AS observed_at,
        date_diff('hour', f.forecast_issued_at, f.valid_time) AS lead_time_hours,
        floor(lead_time_hours / 24)::BIGINT AS lead_day,
        o.wvht - f.wave_height AS error_m,
        o.swh - f.swell_wave_height AS swell_error_m
    FROM staged_forecasts f
    JOIN buoy_stations s ON s.latitude = f.latitude AND s.longitude = f.longitude
    JOIN observations o
      ON o.station_id = s.station_id AND date_trunc('hour', o.timestamp) = f.valid_time
),
all_pairs AS (SELECT * FROM mart_pairs WHERE forecast_issued_at IS NOT NULL),
scored_pairs AS (
    SELECT * FROM all_pairs WHERE error_m IS NOT NULL AND forecast_issued_at < valid_time
)
