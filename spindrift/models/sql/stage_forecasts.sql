-- uses: current_rows
SELECT * EXCLUDE (_loaded_at, _row_no) FROM staged_forecasts
