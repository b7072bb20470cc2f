WITH cleaned AS (
    SELECT
        CAST(ingested_at AS DATE) AS "day", trim(lower(channel), ' ') AS channel, trim(lower(status), ' ') AS status,
        reading_id, flags
    FROM sensor_readings
)
SELECT
    CAST(grouping("day", channel, status) AS INTEGER) AS level, "day", channel, status,
    count(*) AS row_count, count(DISTINCT reading_id) AS readings,
    CAST(coalesce(sum(len(flags)), 0) AS BIGINT) AS flag_count
FROM cleaned
GROUP BY CUBE ("day", channel, status)
HAVING row_count > 0
