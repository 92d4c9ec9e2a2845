SELECT source, station_id, timestamp, latitude, longitude, forecast_issued_at, valid_time,
    copies, loads, versions
FROM (
    SELECT 'observations' AS source, station_id, timestamp,
        count(*) AS copies, count(DISTINCT _loaded_at) AS loads,
        count(DISTINCT (wdir, wspd, gst, pres, atmp, wtmp, dewp, vis, ptdy, tide,
            wvht, swh, swp, wwh, wwp, swd, wwd, steepness, apd, mwd)) AS versions
    FROM raw_buoy_observations GROUP BY station_id, timestamp HAVING copies > 1
    UNION ALL BY NAME
    SELECT 'forecasts' AS source, latitude, longitude, forecast_issued_at, valid_time,
        count(*) AS copies, count(DISTINCT _loaded_at) AS loads,
        count(DISTINCT [*COLUMNS('wave_')]) AS versions
    FROM raw_marine_forecasts
    GROUP BY latitude, longitude, forecast_issued_at, valid_time HAVING copies > 1
)
