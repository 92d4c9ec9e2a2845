-- uses: snapshot_rows
SELECT source, file_path, row_count AS rows_loaded, earliest, latest
FROM loadable_files
LEFT JOIN (
    SELECT 'observations' AS source, file_path, min(timestamp) AS earliest, max(timestamp) AS latest
    FROM observation_records GROUP BY file_path
    UNION ALL
    SELECT 'forecasts', file_path, min(valid_time), max(valid_time)
    FROM forecast_records GROUP BY file_path
) USING (source, file_path)
