-- uses: feed_lines
SELECT * FROM feed_verdicts WHERE reason IS NOT NULL
UNION ALL
SELECT station_id, pulled_at, CASE min(feed) WHEN 'txt' THEN 'spec' ELSE 'txt' END, 'absent', NULL
FROM feed_responses GROUP BY station_id, pulled_at HAVING count(*) = 1
