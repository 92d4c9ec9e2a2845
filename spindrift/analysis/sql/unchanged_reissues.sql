-- uses: current_rows
WITH numbered AS (
    SELECT latitude, longitude, forecast_issued_at, valid_time, [*COLUMNS('wave_')] AS variables,
        dense_rank() OVER (PARTITION BY latitude, longitude ORDER BY forecast_issued_at) AS issue_no
    FROM forecasts
),
compared AS (
    SELECT f.latitude, f.longitude, f.forecast_issued_at, count(p.valid_time) AS shared_hours,
        count(p.valid_time) FILTER (f.variables IS DISTINCT FROM p.variables) AS changed_hours,
        shared_hours > 0 AND changed_hours = 0 AS is_repeat
    FROM numbered f
    LEFT JOIN numbered p
      ON p.latitude = f.latitude AND p.longitude = f.longitude
     AND p.valid_time = f.valid_time AND p.issue_no = f.issue_no - 1
    GROUP BY f.latitude, f.longitude, f.forecast_issued_at
)
SELECT *,
    max(forecast_issued_at) FILTER (NOT is_repeat)
        OVER (PARTITION BY latitude, longitude ORDER BY forecast_issued_at) AS first_seen_at
FROM compared
