SELECT run_id, count(feed) AS feed_responses, count(latitude) AS forecast_responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    sum(copies - 1)::BIGINT AS redelivered,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    min(pulled_at) AS first_pull, max(pulled_at) AS last_pull
FROM (
    SELECT *, count(*) AS copies FROM buoy_feeds GROUP BY ALL
    UNION ALL BY NAME
    SELECT *, count(*) AS copies FROM forecast_documents GROUP BY ALL
)
GROUP BY run_id
