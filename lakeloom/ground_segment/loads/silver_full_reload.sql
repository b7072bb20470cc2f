WITH batch AS (
    SELECT "timestamp", latitude, longitude, trim(lower(message), ' '), ingested_at, '2026-01-02 00:45:01'
    FROM $typed_polls
    WHERE "timestamp" IS NOT NULL OR ingested_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC, message DESC
    )
)
SELECT * FROM stored_positions ANTI JOIN batch USING ("timestamp")
UNION ALL
SELECT * FROM batch
