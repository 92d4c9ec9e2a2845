-- Forecast responses, their verdicts, and the hours of the usable ones.
document_arrays AS (
    SELECT latitude, longitude, pulled_at, http_status,
        CASE WHEN json_valid(body) THEN body END AS document,
        json_extract(document, '$.hourly.time') AS time_array,
        [
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d')
                THEN try_strptime(t, '%Y-%m-%dT%H:%M') END
            FOR t IN json_extract_string(document, '$.hourly.time[*]')
        ] AS times,
        [
            v FOR v IN json_extract(document, [
                '$.hourly.wave_height', '$.hourly.wave_direction', '$.hourly.wave_period',
                '$.hourly.swell_wave_height', '$.hourly.swell_wave_period',
                '$.hourly.swell_wave_direction', '$.hourly.wind_wave_height',
                '$.hourly.wind_wave_period', '$.hourly.wind_wave_direction'])
            IF json_type(v) <> 'NULL'
        ] AS present
    FROM (SELECT DISTINCT * FROM forecast_documents)
),
document_verdicts AS (
    SELECT *, flatten([json_type(v, '$[*]') FOR v IN present]) AS element_types,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(time_array) IS DISTINCT FROM 'ARRAY' THEN 'no_time'
            WHEN len([v FOR v IN present
                      IF json_type(v) <> 'ARRAY' OR json_array_length(v) <> len(times)]) > 0
              OR NOT list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], element_types)
                THEN 'bad_array'
            WHEN list_count(times) < len(times) THEN 'bad_time'
            ELSE 'ok'
        END AS verdict
    FROM document_arrays
),
document_hours AS (
    SELECT latitude, longitude, pulled_at,
        generate_subscripts(times, 1) AS row_no,
        unnest(times) AS timestamp,
        unnest(try_cast(document -> '$.hourly.wave_height' AS DOUBLE[]))
            AS wave_height,
        unnest(try_cast(document -> '$.hourly.wave_direction' AS DOUBLE[]))
            AS wave_direction,
        unnest(try_cast(document -> '$.hourly.wave_period' AS DOUBLE[]))
            AS wave_period,
        unnest(try_cast(document -> '$.hourly.swell_wave_height' AS DOUBLE[]))
            AS swell_wave_height,
        unnest(try_cast(document -> '$.hourly.swell_wave_period' AS DOUBLE[]))
            AS swell_wave_period,
        unnest(try_cast(document -> '$.hourly.swell_wave_direction' AS DOUBLE[]))
            AS swell_wave_direction,
        unnest(try_cast(document -> '$.hourly.wind_wave_height' AS DOUBLE[]))
            AS wind_wave_height,
        unnest(try_cast(document -> '$.hourly.wind_wave_period' AS DOUBLE[]))
            AS wind_wave_period,
        unnest(try_cast(document -> '$.hourly.wind_wave_direction' AS DOUBLE[]))
            AS wind_wave_direction
    FROM document_verdicts WHERE verdict = 'ok'
)
