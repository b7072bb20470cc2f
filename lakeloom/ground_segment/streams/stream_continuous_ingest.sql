SELECT
    load_no, count(*) AS row_count, count(DISTINCT reading_id) AS readings,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM sensor_readings
GROUP BY load_no
