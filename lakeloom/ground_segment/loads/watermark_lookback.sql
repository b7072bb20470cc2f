SELECT reading_id, measure.value AS "value", ingested_at, run_no
FROM sensor_readings
JOIN $reading_runs ON load_no <= run_no AND (mark IS NULL OR ingested_at > mark - INTERVAL 48 HOURS)
QUALIFY 1 = row_number() OVER (PARTITION BY reading_id ORDER BY run_no DESC, ingested_at DESC, measure.value DESC)
