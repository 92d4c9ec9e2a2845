-- uses: snapshot_rows
SELECT * EXCLUDE (file_path, candidates), file_path, candidates FROM winning_records
