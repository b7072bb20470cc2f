SELECT
    reading_id,
    measure.value AS "value",
    ingested_at,
    CASE WHEN load_no > 2 THEN r.craft_id END AS craft_id,
    CASE WHEN load_no > 2 THEN measure.unit END AS unit,
    CASE WHEN load_no > 2 THEN '2025-12-29 00:45:01' ELSE '2025-12-15 00:45:01' END AS write_date
FROM sensor_readings AS r
QUALIFY 1 = row_number() OVER (
    PARTITION BY reading_id
    ORDER BY load_no > 2 DESC, ingested_at DESC, measure.value DESC, r.craft_id DESC, measure.unit DESC
)
