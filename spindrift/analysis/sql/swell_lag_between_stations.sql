-- uses: current_rows, station_distances
WITH series AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour_start, max(swh) AS swell
    FROM observations WHERE swh IS NOT NULL GROUP BY ALL
),
tried AS (
    SELECT station_a, station_b, unnest(range(-12, 13))::INTEGER AS lag_hours
    FROM station_distances WHERE station_a < station_b AND km <= 150
),
lags AS (
    SELECT station_a, station_b, lag_hours,
        corr(a.swell, b.swell) AS correlation, count(*) AS matched_hours
    FROM tried
    JOIN series a ON a.station_id = station_a
    JOIN series b ON b.station_id = station_b AND b.hour_start = a.hour_start + to_hours(lag_hours)
    GROUP BY station_a, station_b, lag_hours
    HAVING count(*) >= 24 AND count(DISTINCT a.swell) > 1 AND count(DISTINCT b.swell) > 1
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY station_a, station_b) - 1e-9
)
SELECT * FROM lags QUALIFY lag_hours = min(lag_hours) OVER (PARTITION BY station_a, station_b)
