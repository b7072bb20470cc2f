SELECT reading_id, craft_id, channel, measured_at
FROM sensor_readings
WHERE craft_id IS NOT NULL OR channel IS NOT NULL
