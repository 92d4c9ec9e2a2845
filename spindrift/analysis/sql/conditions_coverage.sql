SELECT station_id, s.station_id IS NOT NULL AS listed, count(present) AS observations,
    min(timestamp) AS earliest, max(timestamp) AS latest,
    count(DISTINCT timestamp::DATE) AS days_observed
FROM buoy_stations s
FULL JOIN (SELECT DISTINCT station_id, timestamp, true AS present FROM raw_buoy_observations)
    USING (station_id)
GROUP BY ALL
