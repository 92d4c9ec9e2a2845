-- uses: current_rows
WITH local_rows AS (
    SELECT *,
        timezone(coalesce(time_zone, 'America/Los_Angeles'), timezone('UTC', timestamp)) AS clock,
        clock::DATE AS local_date
    FROM observations LEFT JOIN buoy_stations USING (station_id)
)
SELECT station_id, local_date, count(*) AS observations,
    min(wvht) AS min_height_m, avg(wvht) AS mean_height_m, max(wvht) AS max_height_m,
    first(clock ORDER BY wvht DESC, timestamp) FILTER (wvht IS NOT NULL) AS peak_at_local,
    first(swd ORDER BY votes DESC, swd) AS main_swell_compass,
    avg(wtmp) AS mean_water_temp_c
FROM (SELECT *, count(swd) OVER (PARTITION BY station_id, local_date, swd) AS votes FROM local_rows)
GROUP BY station_id, local_date
