-- uses: current_rows
SELECT latitude, longitude, valid_time, newest_issue, count(*) AS members,
    avg(wave_height) AS mean_m, stddev_pop(wave_height) AS spread_m,
    min(wave_height) AS min_m, max(wave_height) AS max_m
FROM (
    SELECT *,
        max(forecast_issued_at) OVER (PARTITION BY latitude, longitude, valid_time) AS newest_issue
    FROM forecasts WHERE wave_height IS NOT NULL AND forecast_issued_at <= valid_time
)
WHERE forecast_issued_at >= newest_issue - INTERVAL 72 HOUR
GROUP BY ALL
