-- uses: current_rows
WITH steps AS (
    SELECT station_id,
        lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS last_before,
        timestamp AS first_after, epoch(first_after - last_before) / 60 AS gap_minutes
    FROM observations QUALIFY last_before IS NOT NULL
),
usual AS (
    SELECT station_id, first(gap_minutes ORDER BY uses DESC, gap_minutes) AS usual_step_minutes
    FROM (SELECT station_id, gap_minutes, count(*) AS uses FROM steps GROUP BY ALL)
    GROUP BY station_id
)
SELECT * FROM steps JOIN usual USING (station_id) WHERE gap_minutes > 120
