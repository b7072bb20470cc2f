WITH polls AS $typed_polls, runs AS (
    SELECT
        load_no AS run_no,
        max(max(ingested_at)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM polls
    GROUP BY load_no
)
SELECT "timestamp", latitude, longitude, trim(lower(polls.message), ' ') AS message, ingested_at, run_no
FROM polls JOIN runs ON load_no <= run_no AND (mark IS NULL OR ingested_at > mark)
WHERE "timestamp" IS NOT NULL OR ingested_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY "timestamp", CASE WHEN "timestamp" IS NULL THEN run_no END
    ORDER BY run_no DESC, ingested_at DESC, latitude DESC, longitude DESC, polls.message DESC
)
