-- uses: current_rows
WITH linked AS (
    SELECT *,
        lag(wvht) OVER by_time >= 2
            AND timestamp <= lag(timestamp) OVER by_time + INTERVAL 3 HOUR AS continues
    FROM observations WHERE wvht IS NOT NULL
    WINDOW by_time AS (PARTITION BY station_id ORDER BY timestamp)
),
numbered AS (
    SELECT *,
        count(*) FILTER (continues IS NOT TRUE)
            OVER (PARTITION BY station_id ORDER BY timestamp) AS event_no
    FROM linked WHERE wvht >= 2
)
SELECT station_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS readings, max(wvht) AS peak_m,
    first(timestamp ORDER BY wvht DESC, timestamp) AS peak_at,
    first(swp ORDER BY wvht DESC, timestamp) AS peak_swell_period_s,
    first(swd ORDER BY wvht DESC, timestamp) AS peak_swell_compass
FROM numbered GROUP BY station_id, event_no HAVING ended_at >= started_at + INTERVAL 3 HOUR
