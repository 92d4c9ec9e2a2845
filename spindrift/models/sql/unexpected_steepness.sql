-- uses: current_rows
SELECT steepness, count(*) AS observations, count(DISTINCT station_id) AS stations,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM staged_observations
WHERE steepness NOT IN ('SWELL', 'AVERAGE', 'STEEP', 'VERY_STEEP')
GROUP BY steepness
