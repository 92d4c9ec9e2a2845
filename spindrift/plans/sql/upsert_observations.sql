-- uses: current_rows, snapshot_rows
WITH stored AS (SELECT * EXCLUDE (_loaded_at, _row_no) FROM staged_observations),
batch AS (SELECT * EXCLUDE (file_path, candidates) FROM winning_records)
SELECT b.*,
    CASE WHEN present IS NULL THEN 'inserted'
        WHEN b IS NOT DISTINCT FROM s THEN 'unchanged' ELSE 'updated' END AS outcome
FROM batch b
LEFT JOIN (SELECT s, true AS present FROM stored s)
  ON (s.station_id, s.timestamp) IS NOT DISTINCT FROM (b.station_id, b.timestamp)
UNION ALL
SELECT s.*, 'untouched' FROM stored s
ANTI JOIN batch b ON (s.station_id, s.timestamp) IS NOT DISTINCT FROM (b.station_id, b.timestamp)
