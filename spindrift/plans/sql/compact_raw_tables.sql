-- uses: current_rows
WITH both_states (source, is_kept, data_time, loaded_at, height) AS (
    SELECT 'observations', false, timestamp, _loaded_at, wvht FROM raw_buoy_observations
    UNION ALL SELECT 'observations', true, timestamp, _loaded_at, wvht FROM staged_observations
    UNION ALL
    SELECT 'forecasts', false, forecast_issued_at, _loaded_at, wave_height FROM raw_marine_forecasts
    UNION ALL
    SELECT 'forecasts', true, forecast_issued_at, _loaded_at, wave_height FROM staged_forecasts
)
SELECT source, date_trunc('month', data_time)::DATE AS data_month,
    count(*) FILTER (NOT is_kept) AS rows_before, count(*) FILTER (is_kept) AS rows_after,
    min(loaded_at) FILTER (is_kept) AS oldest_kept_load,
    sum(height) FILTER (is_kept) AS height_sum_m
FROM both_states GROUP BY ALL
