-- uses: current_rows, pairs
SELECT lead_time_hours, count(*) AS pairs,
    count(error_m) AS wave_pairs, avg(error_m) AS wave_bias_m,
    avg(abs(error_m)) AS wave_mae_m, sqrt(avg(error_m ** 2)) AS wave_rmse_m,
    count(swell_error_m) AS swell_pairs, avg(swell_error_m) AS swell_bias_m,
    avg(abs(swell_error_m)) AS swell_mae_m, sqrt(avg(swell_error_m ** 2)) AS swell_rmse_m
FROM all_pairs GROUP BY lead_time_hours
