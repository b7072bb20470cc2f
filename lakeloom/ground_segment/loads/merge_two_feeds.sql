WITH records AS (
    SELECT folder AS feed, load_no, "timestamp", latitude, ingested_at
    FROM $position_records
    WHERE "timestamp" IS NOT NULL AND folder IN ('positions_a', 'positions_b')
), arrived AS (
    SELECT *, max(ingested_at) FILTER (load_no < run_no) OVER (PARTITION BY feed, run_no) AS mark
    FROM records JOIN (SELECT DISTINCT load_no AS run_no FROM position_files) ON load_no <= run_no
)
SELECT "timestamp", latitude, ingested_at, feed
FROM arrived
WHERE mark IS NULL OR ingested_at > mark
QUALIFY 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY run_no DESC, feed DESC, ingested_at DESC, latitude DESC)
