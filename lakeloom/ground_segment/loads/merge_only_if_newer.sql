WITH batch AS (
    SELECT "timestamp", latitude, longitude, ingested_at, '2026-01-02 00:45:01' AS write_date
    FROM $typed_polls
    WHERE "timestamp" IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC)
), candidates AS (
    SELECT *, false AS wins_ties FROM batch
    UNION ALL
    SELECT * EXCLUDE (message), true FROM stored_positions
)
SELECT * EXCLUDE (wins_ties)
FROM candidates
QUALIFY "timestamp" IS NULL OR 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY ingested_at DESC, wins_ties DESC)
