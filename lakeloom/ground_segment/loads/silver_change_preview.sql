WITH mark AS (
    SELECT max(watermark_value) AS mark FROM load_marks WHERE contract_id = '1'
), batch AS (
    SELECT "timestamp", latitude, longitude, trim(lower(message), ' ') AS cleaned, ingested_at
    FROM $typed_polls, mark
    WHERE (mark.mark IS NULL OR ingested_at > mark.mark) AND ("timestamp" IS NOT NULL OR ingested_at IS NOT NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC, message DESC
    )
), compared AS (
    SELECT
        b."timestamp",
        CASE WHEN s."timestamp" IS NOT NULL THEN concat_ws(
            ',',
            CASE WHEN b.latitude IS DISTINCT FROM s.latitude THEN 'latitude' END,
            CASE WHEN b.longitude IS DISTINCT FROM s.longitude THEN 'longitude' END,
            CASE WHEN b.cleaned IS DISTINCT FROM s.message THEN 'message' END,
            CASE WHEN b.ingested_at IS DISTINCT FROM s.ingested_at THEN 'ingested_at' END
        ) END AS changed_columns
    FROM batch AS b LEFT JOIN stored_positions AS s ON b."timestamp" = s."timestamp"
)
SELECT
    "timestamp",
    CASE WHEN changed_columns IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS "action",
    changed_columns
FROM compared
