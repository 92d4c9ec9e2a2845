-- uses: current_rows, pairs
SELECT station_id,
    row_number() OVER (
        PARTITION BY station_id
        ORDER BY abs(error_m) DESC, observed_at, forecast_issued_at)::INTEGER AS place,
    observed_at, forecast_issued_at, wvht AS observed_m, wave_height AS forecast_m, error_m
FROM scored_pairs QUALIFY place <= 10
