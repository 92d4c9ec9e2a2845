-- The great-circle distance between every two stations.
station_distances AS (
    SELECT a.station_id AS station_a, b.station_id AS station_b,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
    FROM buoy_stations a, buoy_stations b
)
