-- uses: current_rows
SELECT station_id, count(*) AS day_count,
    avg(maximum) - 0.5772156649 * stddev_samp(maximum) * sqrt(6) / pi() AS location_m,
    stddev_samp(maximum) * sqrt(6) / pi() AS scale_m,
    location_m - scale_m * ln(-ln(1 - 1 / 30)) AS level_30d_m,
    location_m - scale_m * ln(-ln(1 - 1 / 365)) AS level_365d_m, max(maximum) AS record_m
FROM (
    SELECT station_id, max(wvht) AS maximum FROM observations
    GROUP BY station_id, timestamp::DATE HAVING count(wvht) >= 12
)
GROUP BY station_id HAVING day_count >= 3
