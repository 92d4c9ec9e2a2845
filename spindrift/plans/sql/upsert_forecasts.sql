-- uses: current_rows
WITH latest AS (
    SELECT (latitude, longitude, forecast_issued_at, valid_time) AS whole_key,
        [*COLUMNS('wave_')] AS variables,
        coalesce(_loaded_at <= forecast_issued_at + INTERVAL 1 HOUR, false) AS is_prompt
    FROM raw_marine_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY whole_key, is_prompt ORDER BY _loaded_at DESC, _row_no DESC) = 1
),
outcomes AS (
    SELECT whole_key,
        CASE WHEN bool_and(is_prompt) THEN 'untouched' WHEN count(*) = 1 THEN 'inserted'
            WHEN count(DISTINCT variables) = 1 THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM latest GROUP BY whole_key
)
SELECT f.* EXCLUDE (_loaded_at, _row_no), outcome
FROM staged_forecasts f
JOIN outcomes
  ON whole_key IS NOT DISTINCT FROM (latitude, longitude, forecast_issued_at, valid_time)
