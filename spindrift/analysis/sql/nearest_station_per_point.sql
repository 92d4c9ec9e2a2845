WITH points AS (
    SELECT latitude, longitude, count(DISTINCT forecast_issued_at) AS issues
    FROM raw_marine_forecasts WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
nearest AS (
    SELECT p.latitude, p.longitude, station_id,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(s.latitude - p.latitude) / 2) ** 2
            + cos(radians(p.latitude)) * cos(radians(s.latitude))
              * sin(radians(s.longitude - p.longitude) / 2) ** 2))) AS distance_km
    FROM points p, buoy_stations s
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (
        PARTITION BY p.latitude, p.longitude ORDER BY round(distance_km * 1000), station_id) = 1
)
SELECT * FROM points LEFT JOIN nearest USING (latitude, longitude)
