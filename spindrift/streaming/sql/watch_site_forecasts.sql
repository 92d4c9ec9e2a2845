WITH files AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS located,
        try_strptime(regexp_extract(file_path, '(?:^|/)(?:old_)?marine_(\d{8}T\d{6}Z)\.parquet$', 1),
            '%Y%m%dT%H%M%SZ') AS forecast_issued_at
    FROM forecast_snapshots
    WHERE forecast_issued_at IS NOT NULL
)
SELECT file_path, _row_no,
    CASE WHEN located THEN latitude ELSE 21.5 END AS latitude,
    CASE WHEN located THEN longitude ELSE -158.25 END AS longitude,
    forecast_issued_at,
    make_timestamp(epoch_us(r.timestamp)) AS valid_time,
    nullif(r.wave_height, 'NaN') AS wave_height,
    nullif(r.wave_direction, 'NaN') AS wave_direction,
    nullif(r.wave_period, 'NaN') AS wave_period,
    nullif(r.swell_wave_height, 'NaN') AS swell_wave_height,
    nullif(r.swell_wave_period, 'NaN') AS swell_wave_period,
    nullif(r.swell_wave_direction, 'NaN') AS swell_wave_direction,
    nullif(r.wind_wave_height, 'NaN') AS wind_wave_height,
    nullif(r.wind_wave_period, 'NaN') AS wind_wave_period,
    nullif(r.wind_wave_direction, 'NaN') AS wind_wave_direction
FROM (
    SELECT * EXCLUDE (records), generate_subscripts(records, 1) AS _row_no, unnest(records) AS r
    FROM files
)
