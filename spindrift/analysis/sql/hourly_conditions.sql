-- uses: current_rows
SELECT * EXCLUDE (east, north),
    CASE WHEN sqrt(east ** 2 + north ** 2) >= 1e-6
        THEN (round(degrees(atan2(east, north)), 4) + 360) % 360 END AS mean_direction_deg
FROM (
    SELECT station_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS observations,
        avg(wvht) AS mean_height_m, max(wvht) AS max_height_m,
        avg(swp) AS mean_swell_period_s, avg(wspd) AS mean_wind_ms,
        last(steepness ORDER BY timestamp) FILTER (steepness IS NOT NULL) AS steepness,
        sum(sin(radians(mwd))) FILTER (mwd BETWEEN 0 AND 360) AS east,
        sum(cos(radians(mwd))) FILTER (mwd BETWEEN 0 AND 360) AS north
    FROM observations GROUP BY station_id, hour_start
)
