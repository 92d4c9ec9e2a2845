-- uses: current_rows, pairs
WITH lines AS (
    SELECT station_id, lead_day, count(*) AS pairs,
        regr_intercept(wvht, wave_height) AS intercept_m, regr_slope(wvht, wave_height) AS slope
    FROM scored_pairs GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT wave_height) > 1
)
SELECT station_id, lead_day, pairs, intercept_m, slope, sqrt(avg(error_m ** 2)) AS raw_rmse_m,
    sqrt(avg((wvht - intercept_m - slope * wave_height) ** 2)) AS fitted_rmse_m
FROM lines JOIN scored_pairs USING (station_id, lead_day) GROUP BY ALL
