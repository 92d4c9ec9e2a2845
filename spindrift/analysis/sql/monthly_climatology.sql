-- uses: current_rows
SELECT station_id, month(timestamp)::INTEGER AS month_no, count(*) AS observations,
    count(DISTINCT year(timestamp)) AS years_covered, avg(wvht) AS mean_m,
    quantile_cont(wvht, 0.5) AS p50_m, quantile_cont(wvht, 0.9) AS p90_m,
    quantile_cont(wvht, 0.99) AS p99_m, max(wvht) AS max_m, avg((wvht >= 2)::INTEGER) AS high_share
FROM observations WHERE wvht IS NOT NULL GROUP BY station_id, month_no
