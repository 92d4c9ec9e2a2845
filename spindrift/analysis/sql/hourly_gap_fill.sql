-- uses: current_rows
WITH readings AS (SELECT station_id, timestamp, wvht FROM observations WHERE wvht IS NOT NULL),
grid AS (
    SELECT station_id,
        unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR))
            AS hour_start
    FROM readings GROUP BY station_id
)
SELECT g.station_id, hour_start,
    CASE WHEN a.timestamp = hour_start THEN a.wvht
        WHEN b.timestamp <= a.timestamp + INTERVAL 6 HOUR THEN a.wvht
            + (b.wvht - a.wvht) * epoch(hour_start - a.timestamp) / epoch(b.timestamp - a.timestamp)
    END AS wave_height_m,
    CASE WHEN a.timestamp = hour_start THEN 'observed'
        WHEN wave_height_m IS NOT NULL THEN 'interpolated' ELSE 'gap' END AS origin
FROM grid g
ASOF JOIN readings a ON a.station_id = g.station_id AND a.timestamp <= hour_start
ASOF JOIN readings b ON b.station_id = g.station_id AND b.timestamp >= hour_start
