WITH silver AS (
    SELECT *, CASE WHEN isfinite(measure.value) THEN measure.value END AS finite
    FROM sensor_readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY reading_id
        ORDER BY ingested_at DESC, measure.value DESC, measured_at DESC, craft_id DESC, channel DESC
    )
)
SELECT
    CAST(measured_at AS DATE) AS "day", trim(lower(channel), ' ') AS channel,
    count(*) AS readings, count(DISTINCT craft_id) AS crafts,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM silver
GROUP BY 1, 2
