-- uses: document_hours
SELECT latitude, longitude, pulled_at AS forecast_issued_at, timestamp AS valid_time,
    row_no AS _row_no, COLUMNS('wave_')
FROM document_hours
