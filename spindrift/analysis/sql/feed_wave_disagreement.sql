-- uses: feed_lines
SELECT station_id, field_name, count(*) AS matches,
    count(*) FILTER (weather IS NOT NULL AND waves IS NOT NULL) AS both_present,
    count(*) FILTER (weather <> waves) AS differing,
    count(weather) FILTER (waves IS NULL) AS weather_only,
    count(waves) FILTER (weather IS NULL) AS wave_only,
    max(abs(weather - waves)) AS max_difference
FROM (
    SELECT station_id, unnest(['WVHT', 'APD', 'MWD']) AS field_name,
        unnest([m.wvht, m.apd, m.mwd]) AS weather, unnest([w.wvht, w.apd, w.mwd]) AS waves
    FROM weather_lines m JOIN wave_lines w USING (station_id, pulled_at, timestamp)
)
GROUP BY ALL
