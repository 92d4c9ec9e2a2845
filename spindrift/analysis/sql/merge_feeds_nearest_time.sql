-- uses: feed_lines
SELECT w.station_id, w.pulled_at, w.line_no, w.timestamp, w.wvht, w.swh,
    m.timestamp AS weather_at, m.wdir, m.wspd, m.wtmp
FROM wave_lines w
SEMI JOIN usable_pulls USING (station_id, pulled_at)
LEFT JOIN weather_lines m
  ON m.station_id = w.station_id AND m.pulled_at = w.pulled_at
 AND abs(epoch(m.timestamp) - epoch(w.timestamp)) <= 1800
QUALIFY row_number() OVER (
    PARTITION BY w.station_id, w.pulled_at, w.line_no
    ORDER BY abs(epoch(m.timestamp) - epoch(w.timestamp)), m.timestamp, m.line_no) = 1
