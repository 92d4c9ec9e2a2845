-- uses: current_rows
SELECT latitude, longitude, valid_time, forecast_issued_at, COLUMNS('wave_') FROM forecasts
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, valid_time ORDER BY forecast_issued_at DESC) = 1
