SELECT craft_id, trim(lower(r.channel), ' ') AS channel, reading_id, measure.value AS "value", measured_at, ingested_at
FROM sensor_readings AS r
WHERE craft_id IS NOT NULL AND r.channel IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY craft_id, trim(lower(r.channel), ' ')
    ORDER BY measured_at DESC, ingested_at DESC, reading_id DESC, measure.value DESC
)
