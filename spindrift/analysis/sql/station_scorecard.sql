-- uses: current_rows, pairs
SELECT station_id, count(*) AS pairs, avg(error_m) AS bias_m, avg(abs(error_m)) AS mae_m,
    sqrt(avg(error_m ** 2)) AS rmse_m, rmse_m / nullif(avg(wvht), 0) AS scatter_index,
    CASE WHEN count(DISTINCT wvht) > 1 AND count(DISTINCT wave_height) > 1
        THEN corr(wvht, wave_height) END AS correlation
FROM scored_pairs GROUP BY station_id
