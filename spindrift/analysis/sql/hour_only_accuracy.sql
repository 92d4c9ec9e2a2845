-- uses: current_rows
SELECT valid_time, count(*) AS pairs, count(wvht - wave_height) AS scored_pairs,
    avg(wvht - wave_height) AS bias_m, avg(abs(wvht - wave_height)) AS mae_m
FROM staged_forecasts JOIN staged_observations ON valid_time = date_trunc('hour', timestamp)
GROUP BY valid_time
