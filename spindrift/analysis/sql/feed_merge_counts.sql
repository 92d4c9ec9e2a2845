-- uses: feed_lines
SELECT station_id, pulled_at,
    count(DISTINCT met_line) AS met_rows, count(DISTINCT wave_line) AS wave_rows,
    count(met_line + wave_line) AS merged_rows,
    count(met_line) FILTER (wave_line IS NULL) AS met_unmatched,
    count(wave_line) FILTER (met_line IS NULL) AS wave_unmatched
FROM usable_pulls
LEFT JOIN (
    SELECT station_id, pulled_at, m.line_no AS met_line, w.line_no AS wave_line
    FROM weather_lines m FULL JOIN wave_lines w USING (station_id, pulled_at, timestamp)
) USING (station_id, pulled_at)
GROUP BY ALL
