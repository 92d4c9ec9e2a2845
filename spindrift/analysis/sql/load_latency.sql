WITH arrivals AS (
    SELECT station_id, timestamp, min(_loaded_at) AS arrival,
        epoch(arrival - timestamp) / 3600 AS delay
    FROM raw_buoy_observations WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY station_id, timestamp
)
SELECT station_id, count(*) AS observations, median(delay) AS median_delay_hours,
    max(delay) AS max_delay_hours, count(*) FILTER (first_from_here < arrival) AS out_of_order
FROM (
    SELECT *, min(arrival) OVER (PARTITION BY station_id ORDER BY timestamp DESC) AS first_from_here
    FROM arrivals
)
GROUP BY station_id
