SELECT
    reading_id, craft_id, channel, measure.value AS "value", measure.unit AS unit, status,
    CASE WHEN flags IS NOT NULL THEN coalesce(list_aggregate(flags, 'string_agg', ','), '') END AS flags,
    note, measured_at, ingested_at, load_no
FROM sensor_readings
