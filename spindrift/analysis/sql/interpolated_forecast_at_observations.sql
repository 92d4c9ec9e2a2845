-- uses: current_rows
WITH station_forecasts AS (SELECT * FROM forecasts JOIN buoy_stations USING (latitude, longitude)),
in_force AS (
    SELECT o.station_id, timestamp, wvht, forecast_issued_at,
        date_trunc('hour', timestamp) AS hour_start, epoch(timestamp - hour_start) / 3600 AS share
    FROM observations o
    ASOF LEFT JOIN (SELECT DISTINCT station_id, forecast_issued_at FROM station_forecasts) i
      ON i.station_id = o.station_id AND i.forecast_issued_at <= o.timestamp
    WHERE wvht IS NOT NULL
)
SELECT o.station_id, timestamp, wvht AS observed_m, o.forecast_issued_at,
    CASE WHEN share = 0 THEN a.wave_height
        ELSE a.wave_height * (1 - share) + b.wave_height * share END AS forecast_m
FROM in_force o
LEFT JOIN station_forecasts a
  ON a.station_id = o.station_id AND a.forecast_issued_at = o.forecast_issued_at
 AND a.valid_time = hour_start
LEFT JOIN station_forecasts b
  ON b.station_id = o.station_id AND b.forecast_issued_at = o.forecast_issued_at
 AND b.valid_time = hour_start + INTERVAL 1 HOUR
