-- uses: feed_lines, document_hours
WITH o AS (
    SELECT * FROM merged_lines
    QUALIFY row_number() OVER (
        PARTITION BY station_id, timestamp ORDER BY pulled_at DESC, line_no DESC) = 1
),
f AS (
    SELECT * FROM document_hours
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, pulled_at, timestamp ORDER BY row_no DESC) = 1
)
SELECT o.station_id, o.timestamp AS observed_at, f.timestamp AS valid_time,
    f.pulled_at AS forecast_issued_at,
    date_diff('hour', f.pulled_at, f.timestamp) AS lead_time_hours,
    wave_height AS forecast_wave_height_m, wvht AS observed_wave_height_m,
    wvht - wave_height AS wave_height_error_m, abs(wvht - wave_height) AS wave_height_abs_error_m,
    swell_wave_height AS forecast_swell_height_m, swh AS observed_swell_height_m,
    swh - swell_wave_height AS swell_height_error_m
FROM f
JOIN buoy_stations s USING (latitude, longitude)
JOIN o ON o.station_id = s.station_id AND date_trunc('hour', o.timestamp) = f.timestamp
