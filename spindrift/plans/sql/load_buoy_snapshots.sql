-- uses: snapshot_rows
SELECT * EXCLUDE (base_name) FROM observation_records
