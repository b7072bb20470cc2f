WITH RECURSIVE slices (number, earliest) AS (
    SELECT 1, min(ingested_at) FROM sensor_readings
    UNION ALL
    SELECT number + 1, (SELECT min(ingested_at) FROM sensor_readings WHERE ingested_at >= earliest + INTERVAL 168 HOURS)
    FROM slices
    WHERE earliest IS NOT NULL
)
SELECT
    number AS round_no,
    earliest AS first_ingested_at,
    max(ingested_at) AS mark_after,
    count(*) FILTER (ingested_at >= earliest) AS rows_read,
    count(DISTINCT reading_id) AS table_rows
FROM slices JOIN sensor_readings ON ingested_at < earliest + INTERVAL 168 HOURS
GROUP BY number, earliest
