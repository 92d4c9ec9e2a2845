-- uses: snapshot_rows
SELECT ['file', 'source', NULL, 'total'][grouping(source, file_path) + 1] AS scope,
    source, file_path, count(*) AS files, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM loadable_files GROUP BY ROLLUP (source, file_path)
