-- Text responses, their verdicts, and the typed lines of the usable ones.
feed_responses AS (
    SELECT *, trim(body, E' \t\r\n') AS stripped,
        regexp_extract_all(ltrim(split_part(stripped, E'\n', 1), '#'), '[^ \t\r]+') AS header
    FROM (SELECT DISTINCT * FROM buoy_feeds)
),
feed_tokens AS (
    SELECT station_id, pulled_at, feed, header, generate_subscripts(lines, 1) AS line_no,
        regexp_extract_all(unnest(lines), '[^ \t\r]+') AS tokens
    FROM (
        SELECT *, [l FOR l IN string_split(stripped, E'\n')[3:] IF trim(l, E' \t\r') <> ''] AS lines
        FROM feed_responses
    )
),
feed_fields AS (
    SELECT station_id, pulled_at, feed, line_no, len(tokens) > len(header) AS is_long,
        map_from_entries([
            (header[i], tokens[i]) FOR i IN range(1, len(header) + 1)
            IF tokens[i] NOT IN ('MM', 'N/A', 'NA', 'NaN', 'null')
        ]) AS field
    FROM feed_tokens
    WHERE list_unique(header) = len(header)
),
feed_checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(field['YY'], '\d{4}') THEN try_strptime(
            field['YY'] || ' ' || field['MM'] || ' ' || field['DD'] || ' '
            || field['hh'] || ' ' || field['mm'], '%Y %m %d %H %M') END AS timestamp,
        len([
            name FOR name IN string_split(
                'WDIR WSPD GST WVHT DPD APD MWD PRES ATMP WTMP DEWP VIS PTDY TIDE SwH SwP WWH WWP', ' ')
            IF NOT regexp_full_match(field[name], '[+-]?(\d+\.?\d*|\.\d+)')
        ]) > 0 AS has_bad_number
    FROM feed_fields
),
feed_verdicts AS (
    SELECT station_id, pulled_at, feed,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(stripped, '') = '' THEN 'empty_body'
            WHEN NOT list_has_all(header, ['YY', 'MM', 'DD', 'hh', 'mm'])
              OR list_unique(header) < len(header) THEN 'bad_header'
            WHEN long_line IS NOT NULL THEN 'long_line'
            WHEN bad_time IS NOT NULL THEN 'bad_time'
            WHEN bad_number IS NOT NULL THEN 'bad_number'
        END AS reason,
        CASE WHEN reason IN ('long_line', 'bad_time', 'bad_number')
            THEN coalesce(long_line, bad_time, bad_number) END AS line_no
    FROM feed_responses
    LEFT JOIN (
        SELECT station_id, pulled_at, feed,
            min(line_no) FILTER (is_long) AS long_line,
            min(line_no) FILTER (timestamp IS NULL) AS bad_time,
            min(line_no) FILTER (has_bad_number) AS bad_number
        FROM feed_checked GROUP BY ALL
    ) USING (station_id, pulled_at, feed)
),
usable_pulls AS (
    SELECT station_id, pulled_at FROM feed_verdicts WHERE reason IS NULL
    GROUP BY ALL HAVING count(*) = 2
),
feed_lines AS (
    SELECT station_id, pulled_at, feed, c.line_no, timestamp,
        try_cast(field['WDIR'] AS DOUBLE) AS wdir,
        try_cast(field['WSPD'] AS DOUBLE) AS wspd,
        try_cast(field['GST'] AS DOUBLE) AS gst,
        try_cast(field['WVHT'] AS DOUBLE) AS wvht,
        try_cast(field['DPD'] AS DOUBLE) AS dpd,
        try_cast(field['APD'] AS DOUBLE) AS apd,
        try_cast(field['MWD'] AS DOUBLE) AS mwd,
        try_cast(field['PRES'] AS DOUBLE) AS pres,
        try_cast(field['ATMP'] AS DOUBLE) AS atmp,
        try_cast(field['WTMP'] AS DOUBLE) AS wtmp,
        try_cast(field['DEWP'] AS DOUBLE) AS dewp,
        try_cast(field['VIS'] AS DOUBLE) AS vis,
        try_cast(field['PTDY'] AS DOUBLE) AS ptdy,
        try_cast(field['TIDE'] AS DOUBLE) AS tide,
        try_cast(field['SwH'] AS DOUBLE) AS swh,
        try_cast(field['SwP'] AS DOUBLE) AS swp,
        try_cast(field['WWH'] AS DOUBLE) AS wwh,
        try_cast(field['WWP'] AS DOUBLE) AS wwp,
        field['SwD'] AS swd, field['WWD'] AS wwd, field['STEEPNESS'] AS steepness
    FROM feed_checked c JOIN feed_verdicts USING (station_id, pulled_at, feed)
    WHERE reason IS NULL
),
weather_lines AS (SELECT * FROM feed_lines WHERE feed = 'txt'),
wave_lines AS (SELECT * FROM feed_lines WHERE feed = 'spec'),
merged_lines AS (
    SELECT station_id, pulled_at, timestamp, w.line_no,
        m.wdir, m.wspd, m.gst, m.dpd, m.pres, m.atmp, m.wtmp, m.dewp, m.vis, m.ptdy, m.tide,
        w.wvht, w.swh, w.swp, w.wwh, w.wwp, w.swd, w.wwd, w.steepness, w.apd, w.mwd,
        w.wtmp AS wtmp_dup
    FROM weather_lines m JOIN wave_lines w USING (station_id, pulled_at, timestamp)
)
