-- Staged observations under their published names. Needs current_rows.
metric_conditions (
    station_id, timestamp, wave_height_m, swell_height_m, swell_period_s, swell_direction_compass,
    wind_wave_height_m, wind_wave_period_s, wind_wave_direction_compass, steepness, avg_period_s,
    wave_direction_deg, wind_speed_ms, wind_direction_deg, water_temp_c
) AS (
    SELECT station_id, timestamp, wvht, swh, swp, swd, wwh, wwp, wwd, steepness, apd, mwd,
        wspd, wdir, wtmp
    FROM staged_observations
)
