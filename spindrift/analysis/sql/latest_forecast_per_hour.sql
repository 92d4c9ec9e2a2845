-- uses: current_rows
SELECT latitude, longitude, valid_time, forecast_issued_at,
    date_diff('hour', forecast_issued_at, valid_time) AS lead_time_hours,
    count(*) OVER same_hour AS issues, COLUMNS('wave_')
FROM forecasts
WHERE wave_height IS NOT NULL AND forecast_issued_at <= valid_time
WINDOW same_hour AS (PARTITION BY latitude, longitude, valid_time)
QUALIFY forecast_issued_at = max(forecast_issued_at) OVER same_hour
