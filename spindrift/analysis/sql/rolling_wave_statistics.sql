-- uses: current_rows
SELECT station_id, timestamp, wvht AS wave_height_m, count(wvht) OVER last_day AS readings_24h,
    avg(wvht) OVER last_day AS mean_24h_m,
    min(wvht) OVER last_day AS min_24h_m, max(wvht) OVER last_day AS max_24h_m,
    wvht - first_value(wvht IGNORE NULLS) OVER last_day AS change_24h_m
FROM observations
WINDOW last_day AS (
    PARTITION BY station_id ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
