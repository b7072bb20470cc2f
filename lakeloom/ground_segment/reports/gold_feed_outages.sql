WITH points AS (
    SELECT "timestamp", count(*) AS polls, "timestamp" - lag("timestamp") OVER (ORDER BY "timestamp") AS step
    FROM position_polls
    WHERE "timestamp" > 0 AND iss_position IS NOT NULL
    GROUP BY "timestamp"
), numbered AS (
    SELECT *, count(*) FILTER (step > 60) OVER (ORDER BY "timestamp") AS stretch FROM points
)
SELECT
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
    count(*) AS fixes, CAST(sum(polls) AS BIGINT) AS polls, max(step) FILTER (step > 60) AS outage_seconds
FROM numbered
GROUP BY stretch
