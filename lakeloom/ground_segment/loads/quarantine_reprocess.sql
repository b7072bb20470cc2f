SELECT 'silver' AS place, reading_id, craft_id, measure.value, ingested_at,
    NOT coalesce(updated_at < TIMESTAMP '2025-12-15', false) AS released
FROM sensor_readings JOIN spacecraft USING (craft_id)
QUALIFY 1 = row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC, measure.value DESC, craft_id DESC)
UNION ALL
SELECT 'quarantine', reading_id, craft_id, measure.value, ingested_at, false
FROM sensor_readings ANTI JOIN spacecraft USING (craft_id)
