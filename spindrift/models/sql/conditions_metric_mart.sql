-- uses: current_rows, metric_conditions
SELECT * FROM metric_conditions
