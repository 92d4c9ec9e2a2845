-- uses: current_rows, pairs
SELECT lead_time_hours, count(*) AS pairs, sqrt(avg(error_m ** 2)) AS forecast_rmse_m,
    sqrt(avg((p.wvht - b.wvht) ** 2)) AS persistence_rmse_m,
    1 - (forecast_rmse_m / nullif(persistence_rmse_m, 0)) ** 2 AS skill
FROM scored_pairs p
ASOF JOIN (SELECT * FROM observations WHERE wvht IS NOT NULL) b
  ON b.station_id = p.station_id AND b.timestamp <= p.forecast_issued_at
WHERE b.timestamp >= p.forecast_issued_at - INTERVAL 6 HOUR
GROUP BY lead_time_hours
