-- uses: current_rows, pairs, compass_sectors
WITH newest AS (
    SELECT * FROM forecasts
    QUALIFY forecast_issued_at = max(forecast_issued_at) OVER (PARTITION BY latitude, longitude)
),
coming AS (
    SELECT *,
        timezone(coalesce(time_zone, 'America/Los_Angeles'), timezone('UTC', valid_time)) AS at_local,
        at_local::DATE AS local_date
    FROM newest JOIN buoy_stations USING (latitude, longitude)
    WHERE valid_time > forecast_issued_at AND wave_height IS NOT NULL
),
days AS (
    SELECT station_id, local_date, forecast_issued_at,
        count(*) OVER same_day AS hour_count,
        round(min(wave_height) OVER same_day * 3.28084 * 10) / 10 AS min_height_ft,
        round(wave_height * 3.28084 * 10) / 10 AS max_height_ft,
        at_local AS peak_at_local,
        date_diff('hour', forecast_issued_at, valid_time) AS lead_time_hours,
        swell_wave_period AS swell_period_s,
        label AS swell_direction_compass
    FROM coming
    LEFT JOIN compass_sectors ON low <= swell_wave_direction AND swell_wave_direction < high
    WINDOW same_day AS (PARTITION BY station_id, local_date)
    QUALIFY row_number() OVER (same_day ORDER BY wave_height DESC, valid_time) = 1
)
SELECT d.*, count(p.error_m) AS past_pairs, avg(abs(p.error_m)) AS past_mae_m
FROM days d
LEFT JOIN all_pairs p
  ON p.station_id = d.station_id AND p.observed_at < d.forecast_issued_at
  AND p.lead_time_hours > 0 AND p.lead_day = floor(d.lead_time_hours / 24)
GROUP BY ALL
