SELECT reading_id, craft_id, channel, measure.value AS "value", measured_at, status
FROM sensor_readings
WHERE craft_id IS NOT NULL AND channel IS NOT NULL AND measure.value IS NOT NULL AND measured_at IS NOT NULL
