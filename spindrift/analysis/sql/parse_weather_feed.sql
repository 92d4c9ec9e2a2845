-- uses: feed_lines
SELECT station_id, pulled_at, line_no, timestamp,
    wdir, wspd, gst, wvht, dpd, apd, mwd, pres, atmp, wtmp, dewp, vis, ptdy, tide
FROM weather_lines
