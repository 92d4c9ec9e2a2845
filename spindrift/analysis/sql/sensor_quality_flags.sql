-- uses: current_rows
WITH compared AS (
    SELECT station_id, timestamp,
        wvht > 2 * lag(wvht) OVER by_time AND wvht > 2 * lead(wvht) OVER by_time
            AND lag(timestamp) OVER by_time >= timestamp - INTERVAL 2 HOUR
            AND lead(timestamp) OVER by_time <= timestamp + INTERVAL 2 HOUR AS is_spike,
        [wvht, apd, mwd] IS DISTINCT FROM lag([wvht, apd, mwd]) OVER by_time AS changed
    FROM observations WHERE wvht IS NOT NULL
    WINDOW by_time AS (PARTITION BY station_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY station_id ORDER BY timestamp) AS run_no
    FROM compared
)
SELECT station_id, timestamp, 'bad_bearing' AS flag FROM observations
WHERE mwd < 0 OR mwd > 360 OR wdir < 0 OR wdir > 360
UNION ALL SELECT station_id, timestamp, 'spike' FROM compared WHERE is_spike
UNION ALL SELECT station_id, timestamp, 'stuck' FROM numbered
QUALIFY count(*) OVER (PARTITION BY station_id, run_no) >= 6
