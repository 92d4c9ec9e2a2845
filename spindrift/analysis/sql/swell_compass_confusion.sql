-- uses: current_rows, pairs, compass_sectors
SELECT label AS forecast_compass, swd AS observed_compass, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM all_pairs JOIN compass_sectors ON low <= swell_wave_direction AND swell_wave_direction < high
WHERE forecast_issued_at < valid_time AND swd IS NOT NULL
GROUP BY label, swd
