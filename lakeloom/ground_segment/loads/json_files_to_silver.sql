SELECT
    "timestamp", latitude, longitude, trim(lower(p.message), ' ') AS message, ingested_at,
    '2026-01-02 00:45:01' AS write_date
FROM $position_records AS p
WHERE "timestamp" IS NOT NULL OR ingested_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC, p.message DESC
)
