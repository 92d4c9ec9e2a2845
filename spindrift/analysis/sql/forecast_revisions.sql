-- uses: current_rows
WITH changes AS (
    SELECT latitude, longitude, forecast_issued_at, valid_time,
        lag(forecast_issued_at) OVER by_issue AS previous_issued_at, wave_height AS wave_height_m,
        wave_height - lag(wave_height) OVER by_issue AS change_m,
        wave_height - first_value(wave_height) OVER by_issue AS drift_m
    FROM forecasts WHERE wave_height IS NOT NULL
    WINDOW by_issue AS (PARTITION BY latitude, longitude, valid_time ORDER BY forecast_issued_at)
)
SELECT c.*, coalesce(sign(c.change_m) = -sign(earlier.change_m), false) AS reversal
FROM changes c
ASOF LEFT JOIN (SELECT * FROM changes WHERE change_m <> 0) earlier
  ON earlier.latitude = c.latitude AND earlier.longitude = c.longitude
 AND earlier.valid_time = c.valid_time AND earlier.forecast_issued_at < c.forecast_issued_at
WHERE c.previous_issued_at IS NOT NULL
