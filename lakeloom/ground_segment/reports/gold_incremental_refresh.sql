WITH silver AS (
    SELECT *
    FROM sensor_readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY reading_id ORDER BY ingested_at DESC, measure.value DESC, measured_at DESC, craft_id DESC
    )
)
SELECT
    craft_id, CAST(measured_at AS DATE) AS "day",
    count(*) AS readings, count(measure.value) AS valued, max(ingested_at) AS last_ingested_at
FROM silver
GROUP BY 1, 2
