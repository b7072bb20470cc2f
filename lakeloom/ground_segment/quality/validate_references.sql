SELECT
    craft_id,
    CASE WHEN craft_id IS NULL THEN 'no_craft' ELSE 'unknown_craft' END AS problem,
    count(*) AS row_count, count(DISTINCT reading_id) AS readings,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM sensor_readings ANTI JOIN spacecraft USING (craft_id)
GROUP BY craft_id
