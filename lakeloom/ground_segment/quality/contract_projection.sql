SELECT
    CAST(reading_id AS VARCHAR) AS reading_key, craft_id AS craft,
    measure.value AS "value", TRY_CAST(trunc(measure.value) AS INTEGER) AS whole_value, measure.unit AS unit,
    CAST(measured_at AS DATE) AS measured_on, ingested_at AS received_at, load_no AS delivery
FROM sensor_readings
