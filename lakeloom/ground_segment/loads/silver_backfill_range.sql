WITH batch AS (
    SELECT "timestamp", latitude, longitude, ingested_at, '2026-01-03 00:45:01' AS write_date
    FROM $typed_polls
    WHERE "timestamp" IS NOT NULL AND ingested_at >= TIMESTAMP '2025-04-01' AND ingested_at < TIMESTAMP '2025-07-01'
    QUALIFY 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC)
), candidates AS (
    SELECT *, true AS wins_ties FROM batch
    UNION ALL
    SELECT * EXCLUDE (message), false FROM stored_positions
)
SELECT * EXCLUDE (wins_ties)
FROM candidates
QUALIFY "timestamp" IS NULL OR 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY ingested_at DESC, wins_ties DESC)
