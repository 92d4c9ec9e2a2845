-- uses: current_rows
SELECT *, epoch(max(last_seen) OVER (PARTITION BY coast) - last_seen) / 3600 AS hours_behind
FROM (
    SELECT station_id, station_name, coast, max(timestamp) AS last_seen,
        arg_max(wvht, timestamp) AS wave_height_m,
        max(timestamp) FILTER (wvht IS NOT NULL) AS wave_at,
        arg_max(wspd, timestamp) AS wind_speed_ms,
        max(timestamp) FILTER (wspd IS NOT NULL) AS wind_at,
        arg_max(wtmp, timestamp) AS water_temp_c,
        max(timestamp) FILTER (wtmp IS NOT NULL) AS water_at
    FROM observations JOIN buoy_stations USING (station_id) GROUP BY ALL
)
