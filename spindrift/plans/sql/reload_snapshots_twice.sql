-- uses: snapshot_rows
WITH once AS (
    SELECT 'observations' AS source, (SELECT count(*) FROM observation_records) AS records,
        count(*) AS staged_rows, sum(wvht) AS height_sum_m
    FROM winning_records
    UNION ALL
    SELECT 'forecasts', (SELECT count(*) FROM forecast_records), count(*), sum(wave_height)
    FROM (
        SELECT * FROM forecast_records
        QUALIFY row_number() OVER (
            PARTITION BY latitude, longitude, forecast_issued_at, valid_time
            ORDER BY base_name DESC, file_path DESC, _row_no DESC) = 1
    )
)
SELECT source, run_no, records * run_no AS raw_rows, staged_rows, height_sum_m
FROM (SELECT *, unnest([1, 2]) AS run_no FROM once)
