-- uses: current_rows, pairs
SELECT station_id, observed_at, valid_time, forecast_issued_at, lead_time_hours,
    wave_height AS forecast_wave_height_m, wvht AS observed_wave_height_m,
    error_m AS wave_height_error_m, abs(error_m) AS wave_height_abs_error_m,
    swell_wave_height AS forecast_swell_height_m, swh AS observed_swell_height_m,
    swell_error_m AS swell_height_error_m
FROM mart_pairs
