WITH bronze AS (
    SELECT *
    FROM $typed_polls
    WHERE "timestamp" IS NOT NULL
        AND ingested_at <= coalesce((SELECT watermark_value FROM load_marks WHERE contract_id = '1'), ingested_at)
    QUALIFY 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC)
), silver AS (
    SELECT * FROM stored_positions WHERE "timestamp" IS NOT NULL
)
SELECT
    "timestamp",
    CASE
        WHEN silver."timestamp" IS NULL THEN 'missing_in_silver'
        WHEN bronze."timestamp" IS NULL THEN 'missing_in_bronze'
        WHEN silver.ingested_at IS NULL OR silver.ingested_at < bronze.ingested_at THEN 'silver_older'
        WHEN silver.ingested_at > bronze.ingested_at THEN 'silver_newer'
        WHEN silver.latitude IS DISTINCT FROM bronze.latitude
            OR silver.longitude IS DISTINCT FROM bronze.longitude THEN 'values_differ'
    END AS finding,
    bronze.ingested_at AS bronze_ingested_at,
    silver.ingested_at AS silver_ingested_at
FROM bronze FULL JOIN silver USING ("timestamp")
WHERE finding IS NOT NULL
