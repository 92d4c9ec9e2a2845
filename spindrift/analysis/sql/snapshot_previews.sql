-- uses: snapshot_rows
SELECT 'observations' AS source, file_path, _row_no AS row_no, timestamp,
    wvht AS wave_height_m, apd AS avg_period_s, mwd AS wave_direction_deg
FROM observation_records WHERE _row_no <= 5
UNION ALL
SELECT 'forecasts', file_path, _row_no, valid_time, wave_height, wave_period, wave_direction
FROM forecast_records WHERE _row_no <= 5
