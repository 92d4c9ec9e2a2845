-- uses: document_hours
SELECT latitude, longitude, pulled_at, verdict, len(times) AS hour_count,
    list_min(times) AS first_hour, list_max(times) AS last_hour,
    9 - len(present) AS absent_variables,
    len([kind FOR kind IN element_types IF kind = 'NULL']) AS null_values
FROM document_verdicts WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT latitude, longitude, pulled_at, verdict FROM document_verdicts WHERE verdict <> 'ok'
