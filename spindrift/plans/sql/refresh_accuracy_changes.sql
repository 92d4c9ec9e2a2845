-- uses: current_rows, snapshot_rows
SELECT w.station_id, w.timestamp AS observed_at, f.forecast_issued_at,
    CASE WHEN o.station_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    o.wvht - wave_height AS old_wave_error_m, w.wvht - wave_height AS new_wave_error_m,
    o.swh - swell_wave_height AS old_swell_error_m, w.swh - swell_wave_height AS new_swell_error_m
FROM winning_records w
JOIN buoy_stations s ON s.station_id = w.station_id
JOIN forecasts f
  ON f.latitude = s.latitude AND f.longitude = s.longitude
 AND f.valid_time = date_trunc('hour', w.timestamp)
LEFT JOIN observations o ON o.station_id = w.station_id AND o.timestamp = w.timestamp
WHERE o.station_id IS NULL OR (o.wvht, o.swh) IS DISTINCT FROM (w.wvht, w.swh)
