WITH top AS (
    SELECT *, count(*) OVER (PARTITION BY reading_id) AS all_rows
    FROM sensor_readings
    QUALIFY 1 = rank() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC)
)
SELECT
    reading_id, ingested_at,
    count(DISTINCT (craft_id, channel, measure.value, status)) AS variants, count(*) AS top_rows, all_rows
FROM top
GROUP BY reading_id, ingested_at, all_rows
HAVING variants > 1
