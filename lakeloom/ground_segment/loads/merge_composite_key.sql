SELECT craft_id, channel, reading_id, measure.value AS "value", measured_at, load_no
FROM sensor_readings
WHERE craft_id IS NOT NULL OR channel IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY craft_id, channel, CASE WHEN craft_id IS NULL OR channel IS NULL THEN load_no END
    ORDER BY load_no DESC, measured_at DESC, reading_id DESC, measure.value DESC
)
