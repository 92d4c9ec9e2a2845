-- uses: current_rows, pairs
SELECT coast, valid_month, lead_day, grouping(coast, valid_month, lead_day)::INTEGER AS rolled_up,
    count(*) AS pairs, avg(error_m) AS bias_m, avg(abs(error_m)) AS mae_m
FROM (SELECT *, date_trunc('month', valid_time)::DATE AS valid_month FROM scored_pairs)
GROUP BY CUBE (coast, valid_month, lead_day) HAVING count(*) > 0
