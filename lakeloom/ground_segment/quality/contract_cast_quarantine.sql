SELECT
    "timestamp", latitude_text AS latitude, longitude_text AS longitude, ingested_at_text AS ingested_at, load_no,
    concat_ws(
        ',',
        CASE WHEN latitude_text IS NOT NULL AND p.latitude IS NULL THEN 'latitude' END,
        CASE WHEN longitude_text IS NOT NULL AND p.longitude IS NULL THEN 'longitude' END,
        CASE WHEN ingested_at_text IS NOT NULL AND p.ingested_at IS NULL THEN 'ingested_at' END
    ) AS failed_columns
FROM $typed_polls AS p
WHERE failed_columns != ''
