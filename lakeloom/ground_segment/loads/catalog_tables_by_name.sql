WITH first_run AS (
    SELECT reading_id, craft_id, ingested_at
    FROM sensor_readings
    WHERE load_no <= 2
    QUALIFY 1 = row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC, craft_id DESC)
),
second_run AS (
    SELECT reading_id, craft_id, ingested_at
    FROM sensor_readings, (SELECT max(ingested_at) AS mark FROM first_run)
    WHERE mark IS NULL OR ingested_at > mark
    QUALIFY 1 = row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC, craft_id DESC)
),
silver AS (
    SELECT * FROM first_run ANTI JOIN second_run USING (reading_id)
    UNION ALL
    SELECT * FROM second_run
)
SELECT
    bronze.craft_id, bronze_rows, coalesce(silver_rows, 0) AS silver_rows, last_ingested_at,
    (SELECT max(ingested_at) FROM silver) AS mark, 'Raw sensor readings' AS bronze_comment
FROM (SELECT craft_id, count(*) AS bronze_rows FROM sensor_readings GROUP BY 1) AS bronze
LEFT JOIN (SELECT craft_id, count(*) AS silver_rows, max(ingested_at) AS last_ingested_at FROM silver GROUP BY 1) AS kept
    ON bronze.craft_id IS NOT DISTINCT FROM kept.craft_id
