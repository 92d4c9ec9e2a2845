-- uses: current_rows
WITH predicted AS (
    SELECT latitude, longitude, forecast_issued_at, valid_time::DATE AS peak_date,
        max(wave_height) AS forecast_peak_m,
        first(valid_time ORDER BY wave_height DESC, valid_time) AS forecast_peak_at
    FROM forecasts WHERE wave_height IS NOT NULL GROUP BY ALL HAVING count(*) >= 24
),
seen AS (
    SELECT station_id, timestamp::DATE AS peak_date, max(wvht) AS observed_peak_m,
        first(timestamp ORDER BY wvht DESC, timestamp) AS observed_peak_at
    FROM observations WHERE wvht IS NOT NULL GROUP BY ALL HAVING count(*) >= 12
)
SELECT station_id, forecast_issued_at, peak_date, forecast_peak_m, observed_peak_m,
    forecast_peak_at, observed_peak_at, observed_peak_m - forecast_peak_m AS peak_error_m,
    epoch(observed_peak_at - forecast_peak_at) / 60 AS timing_error_minutes
FROM predicted JOIN buoy_stations USING (latitude, longitude) JOIN seen USING (station_id, peak_date)
WHERE peak_date > forecast_issued_at::DATE
