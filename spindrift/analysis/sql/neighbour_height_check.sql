-- uses: current_rows, station_distances
WITH heights AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour_start, max(wvht) AS height_m
    FROM observations WHERE wvht IS NOT NULL GROUP BY ALL
)
SELECT own.station_id, own.hour_start, own.height_m, count(*) AS neighbours,
    median(other.height_m) AS neighbour_median_m,
    own.height_m > 2 * neighbour_median_m + 1e-9
        OR neighbour_median_m > 2 * own.height_m + 1e-9 AS suspect
FROM heights own
JOIN station_distances ON station_a = own.station_id AND station_b <> station_a AND km <= 150
JOIN heights other ON other.station_id = station_b AND other.hour_start = own.hour_start
GROUP BY own.station_id, own.hour_start, own.height_m HAVING count(*) >= 2
