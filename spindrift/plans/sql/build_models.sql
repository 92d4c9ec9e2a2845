-- uses: current_rows, pairs
SELECT unnest(['stg_buoy_observations', 'fct_surf_conditions']) AS model, count(*) AS row_count,
    min(timestamp) AS earliest, max(timestamp) AS latest,
    count(wvht) AS height_count, sum(wvht) AS height_sum_m
FROM staged_observations
UNION ALL
SELECT unnest(['stg_marine_forecasts', 'fct_marine_forecasts']), count(*),
    min(valid_time), max(valid_time), count(wave_height), sum(wave_height)
FROM staged_forecasts
UNION ALL
SELECT 'fct_forecast_accuracy', count(*),
    min(valid_time), max(valid_time), count(error_m), sum(abs(error_m))
FROM mart_pairs
