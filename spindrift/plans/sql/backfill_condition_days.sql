-- uses: current_rows, snapshot_rows
SELECT timestamp::DATE AS observed_date, count(w.station_id) > 0 AS touched,
    count(o.station_id) AS rows_before, count(*) AS rows_after,
    avg(CASE WHEN w.station_id IS NULL THEN o.wvht ELSE w.wvht END) AS mean_height_m
FROM observations o FULL JOIN winning_records w USING (station_id, timestamp)
WHERE timestamp IS NOT NULL
GROUP BY observed_date
