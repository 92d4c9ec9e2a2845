-- uses: current_rows, compass_sectors
SELECT station_id, label AS compass, least(floor(wvht * 2) / 2, 5) AS height_from_m,
    count(*) AS observations, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
    avg(apd) AS mean_period_s
FROM observations JOIN compass_sectors ON low <= mwd AND mwd < high
WHERE wvht >= 0 AND mwd BETWEEN 0 AND 360
GROUP BY station_id, label, height_from_m
