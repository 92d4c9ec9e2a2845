-- uses: current_rows
SELECT station_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS observations,
    count(wvht) AS readings, avg(wvht) AS mean_height_m, max(wvht) AS max_height_m
FROM observations GROUP BY station_id, hour_start
