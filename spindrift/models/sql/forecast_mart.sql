-- uses: current_rows, compass_sectors
WITH renamed AS (
    SELECT * EXCLUDE (_loaded_at, _row_no) RENAME (
        wave_height AS wave_height_m, wave_direction AS wave_direction_deg,
        wave_period AS avg_period_s, swell_wave_height AS swell_height_m,
        swell_wave_period AS swell_period_s, swell_wave_direction AS swell_direction_deg,
        wind_wave_height AS wind_wave_height_m, wind_wave_period AS wind_wave_period_s,
        wind_wave_direction AS wind_wave_direction_deg)
    FROM staged_forecasts
)
SELECT latitude, longitude,
    forecast_issued_at,
    timezone('America/Los_Angeles', timezone('UTC', forecast_issued_at)) AS forecast_issued_at_local,
    valid_time,
    timezone('America/Los_Angeles', timezone('UTC', valid_time)) AS valid_time_local,
    date_diff('hour', forecast_issued_at, valid_time) AS lead_time_hours,
    wave_height_m, round(wave_height_m * 3.28084 * 10) / 10 + 0::DOUBLE AS wave_height_ft,
    swell_height_m, round(swell_height_m * 3.28084 * 10) / 10 + 0::DOUBLE AS swell_height_ft,
    swell_period_s, avg_period_s,
    wave_direction_deg, wave.label AS wave_direction_compass,
    swell_direction_deg, swell.label AS swell_direction_compass,
    wind_wave_height_m,
    round(wind_wave_height_m * 3.28084 * 10) / 10 + 0::DOUBLE AS wind_wave_height_ft,
    wind_wave_period_s, wind_wave_direction_deg, wind.label AS wind_wave_direction_compass
FROM renamed
LEFT JOIN compass_sectors wave
  ON wave.low <= wave_direction_deg AND wave_direction_deg < wave.high
LEFT JOIN compass_sectors swell
  ON swell.low <= swell_direction_deg AND swell_direction_deg < swell.high
LEFT JOIN compass_sectors wind
  ON wind.low <= wind_wave_direction_deg AND wind_wave_direction_deg < wind.high
