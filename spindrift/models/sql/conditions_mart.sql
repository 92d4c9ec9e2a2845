-- uses: current_rows, metric_conditions, compass_sectors
SELECT station_id,
    timestamp,
    timezone('America/Los_Angeles', timezone('UTC', timestamp)) AS timestamp_local,
    wave_height_m, round(wave_height_m * 3.28084 * 10) / 10 + 0::DOUBLE AS wave_height_ft,
    swell_height_m, round(swell_height_m * 3.28084 * 10) / 10 + 0::DOUBLE AS swell_height_ft,
    swell_period_s, swell_direction_compass, avg_period_s,
    wind_wave_height_m,
    round(wind_wave_height_m * 3.28084 * 10) / 10 + 0::DOUBLE AS wind_wave_height_ft,
    wind_wave_period_s, wind_wave_direction_compass, steepness,
    wave_direction_deg, wave.label AS wave_direction_compass,
    wind_speed_ms, wind_direction_deg, wind.label AS wind_direction_compass,
    water_temp_c, round((water_temp_c * 9 / 5 + 32) * 10) / 10 + 0::DOUBLE AS water_temp_f
FROM metric_conditions
LEFT JOIN compass_sectors wave ON wave.low <= wave_direction_deg AND wave_direction_deg < wave.high
LEFT JOIN compass_sectors wind ON wind.low <= wind_direction_deg AND wind_direction_deg < wind.high
