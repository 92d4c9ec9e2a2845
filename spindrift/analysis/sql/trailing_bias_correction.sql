-- uses: current_rows, pairs
WITH predictions AS (
    SELECT station_id, forecast_issued_at, valid_time, wave_height AS raw_m
    FROM forecasts JOIN buoy_stations USING (latitude, longitude)
    WHERE wave_height IS NOT NULL AND forecast_issued_at < valid_time
),
biases AS (
    SELECT i.station_id, i.forecast_issued_at,
        count(error_m) AS history_pairs, coalesce(avg(error_m), 0) AS bias_m
    FROM (SELECT DISTINCT station_id, forecast_issued_at FROM predictions) i
    LEFT JOIN scored_pairs p
      ON p.station_id = i.station_id AND observed_at < i.forecast_issued_at
     AND observed_at >= i.forecast_issued_at - INTERVAL 72 HOUR
    GROUP BY ALL
)
SELECT * EXCLUDE (raw_m), raw_m, greatest(raw_m + bias_m, 0) AS corrected_m
FROM predictions JOIN biases USING (station_id, forecast_issued_at)
