-- uses: current_rows, pairs, compass_sectors
WITH labels AS (SELECT label, centre FROM compass_sectors WHERE centre < 360),
compared AS (
    SELECT lead_day,
        unnest(['wave_height', 'wave_period', 'wave_direction',
            'swell_wave_height', 'swell_wave_period', 'swell_wave_direction',
            'wind_wave_height', 'wind_wave_period', 'wind_wave_direction']) AS variable_name,
        unnest([wave_height, wave_period, wave_direction,
            swell_wave_height, swell_wave_period, swell_wave_direction,
            wind_wave_height, wind_wave_period, wind_wave_direction]) AS predicted,
        unnest([wvht, apd, mwd, swh, swp, swell.centre, wwh, wwp, wind.centre]) AS seen
    FROM all_pairs
    LEFT JOIN labels swell ON swell.label = swd
    LEFT JOIN labels wind ON wind.label = wwd
),
errors AS (
    SELECT *,
        CASE WHEN variable_name NOT LIKE '%direction' THEN seen - predicted
            WHEN seen BETWEEN 0 AND 360 AND predicted BETWEEN 0 AND 360
            THEN (seen - predicted + 540) % 360 - 180 END AS difference
    FROM compared
)
SELECT variable_name, lead_day, count(*) AS pairs,
    avg(difference) AS bias, avg(abs(difference)) AS mae
FROM errors WHERE difference IS NOT NULL GROUP BY ALL
