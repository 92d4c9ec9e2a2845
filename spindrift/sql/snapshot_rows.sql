-- The loadable snapshot files, their records, and each observation's winning record.
observation_files AS (
    SELECT *, string_split(file_path, '/')[-1] AS base_name FROM buoy_snapshots
    WHERE base_name GLOB 'buoy_*.parquet' AND records IS NOT NULL
),
forecast_files AS (
    SELECT *, string_split(file_path, '/')[-1] AS base_name,
        try_strptime(regexp_extract(base_name, '^marine_(\d{8}T\d{6}Z)\.parquet$', 1),
            '%Y%m%dT%H%M%SZ') AS forecast_issued_at
    FROM forecast_snapshots
    WHERE forecast_issued_at IS NOT NULL AND records IS NOT NULL
),
loadable_files AS (
    SELECT 'observations' AS source, file_path, len(records) AS row_count FROM observation_files
    UNION ALL
    SELECT 'forecasts', file_path, len(records) FROM forecast_files
),
observation_records AS (
    SELECT file_path, _row_no, split_part(base_name, '_', 2) AS station_id,
        make_timestamp(epoch_us(r.timestamp)) AS timestamp,
        nullif(r.wdir, 'NaN') AS wdir,
        nullif(r.wspd, 'NaN') AS wspd,
        nullif(r.gst, 'NaN') AS gst,
        nullif(r.pres, 'NaN') AS pres,
        nullif(r.atmp, 'NaN') AS atmp,
        nullif(r.wtmp, 'NaN') AS wtmp,
        nullif(r.dewp, 'NaN') AS dewp,
        nullif(r.vis, 'NaN') AS vis,
        nullif(r.ptdy, 'NaN') AS ptdy,
        nullif(r.tide, 'NaN') AS tide,
        nullif(r.wvht, 'NaN') AS wvht,
        nullif(r.swh, 'NaN') AS swh,
        nullif(r.swp, 'NaN') AS swp,
        nullif(r.wwh, 'NaN') AS wwh,
        nullif(r.wwp, 'NaN') AS wwp,
        r.swd,
        r.wwd,
        r.steepness,
        nullif(r.apd, 'NaN') AS apd,
        nullif(r.mwd, 'NaN') AS mwd,
        base_name
    FROM (
        SELECT file_path, base_name, generate_subscripts(records, 1) AS _row_no, unnest(records) AS r
        FROM observation_files
    )
),
forecast_records AS (
    SELECT file_path, _row_no,
        CASE WHEN located THEN latitude ELSE 32.933 END AS latitude,
        CASE WHEN located THEN longitude ELSE -117.391 END AS longitude,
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
        nullif(r.wind_wave_direction, 'NaN') AS wind_wave_direction,
        base_name
    FROM (
        SELECT * EXCLUDE (records), latitude IS NOT NULL AND longitude IS NOT NULL AS located,
            generate_subscripts(records, 1) AS _row_no, unnest(records) AS r
        FROM forecast_files
    )
),
winning_records AS (
    SELECT * EXCLUDE (_row_no, base_name),
        count(*) OVER (PARTITION BY station_id, timestamp) AS candidates
    FROM observation_records
    QUALIFY row_number() OVER (
        PARTITION BY station_id, timestamp
        ORDER BY base_name DESC, file_path DESC, _row_no DESC) = 1
)
