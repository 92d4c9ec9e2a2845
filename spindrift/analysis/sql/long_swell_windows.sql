-- uses: current_rows
SELECT latitude, longitude, forecast_issued_at,
    min(valid_time) AS first_hour, max(valid_time) AS last_hour, count(*) AS hour_count,
    max(swell_wave_height) AS peak_swell_m, max(swell_wave_period) AS longest_period_s
FROM (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM INTERVAL 1 HOUR) OVER by_hour AS window_no
    FROM (
        SELECT *, valid_time - lag(valid_time) OVER by_hour AS step
        FROM forecasts
        WHERE valid_time > forecast_issued_at AND swell_wave_height >= 1 AND swell_wave_period >= 10
          AND (wind_wave_height IS NULL OR wind_wave_height < swell_wave_height)
        WINDOW by_hour AS (PARTITION BY latitude, longitude, forecast_issued_at ORDER BY valid_time)
    )
    WINDOW by_hour AS (PARTITION BY latitude, longitude, forecast_issued_at ORDER BY valid_time)
)
GROUP BY latitude, longitude, forecast_issued_at, window_no HAVING count(*) >= 3
