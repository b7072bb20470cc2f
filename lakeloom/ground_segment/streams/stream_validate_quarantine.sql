SELECT
    reading_id, craft_id, measure.value AS "value", measured_at, ingested_at,
    concat_ws(
        ',',
        CASE WHEN spacecraft.craft_id IS NULL THEN 'craft_known' END,
        CASE WHEN (measured_at <= ingested_at) IS NOT TRUE THEN 'time_in_order' END,
        CASE WHEN (measure.value BETWEEN 0 AND 10000) IS NOT TRUE THEN 'value_in_range' END
    ) AS reasons
FROM sensor_readings LEFT JOIN spacecraft USING (craft_id)
WHERE reasons != ''
