WITH reported (destination_table, contract_id, watermark_column, watermark_value) AS (
    SELECT 'silver.dbo.positions', '1', 'ingested_at', max(ingested_at) FROM $typed_polls
    UNION ALL SELECT 'silver.dbo.readings', '2', 'ingested_at', max(ingested_at) FROM sensor_readings
    UNION ALL SELECT 'silver.dbo.channel_state', '3', 'measured_at', max(measured_at) FROM sensor_readings
    UNION ALL SELECT 'silver.fleet.spacecraft', '4', 'updated_at', max(updated_at) FROM spacecraft
), candidates AS (
    SELECT *, false AS is_stored FROM reported WHERE watermark_value IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_stored FROM load_marks
)
SELECT * EXCLUDE (is_stored)
FROM candidates
QUALIFY 1 = row_number() OVER (PARTITION BY contract_id ORDER BY watermark_value DESC, is_stored DESC)
