-- uses: current_rows, pairs
SELECT lead_day, threshold_m,
    count(*) FILTER (wvht >= threshold_m AND wave_height >= threshold_m) AS hits,
    count(*) FILTER (wvht >= threshold_m AND wave_height < threshold_m) AS misses,
    count(*) FILTER (wvht < threshold_m AND wave_height >= threshold_m) AS false_alarms,
    count(*) FILTER (wvht < threshold_m AND wave_height < threshold_m) AS correct_negatives,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM (SELECT *, unnest([1.5, 2, 3]::DOUBLE[]) AS threshold_m FROM scored_pairs)
GROUP BY lead_day, threshold_m
