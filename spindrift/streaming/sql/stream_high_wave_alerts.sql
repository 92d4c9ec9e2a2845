WITH triggers AS (
    SELECT station_id, timestamp, max(wvht) AS peak_m,
        timestamp - lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS pause
    FROM raw_buoy_observations
    WHERE wvht >= 2.5 AND station_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY station_id, timestamp
)
SELECT station_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS trigger_count, max(peak_m) AS peak_m
FROM (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 3 HOUR)
            OVER (PARTITION BY station_id ORDER BY timestamp) AS alert_no
    FROM triggers
)
GROUP BY station_id, alert_no
