WITH polls AS $typed_polls, runs AS (
    SELECT
        load_no AS run_no,
        max(max("timestamp")) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM polls
    GROUP BY load_no
)
SELECT "timestamp" AS epoch_seconds, latitude, longitude, run_no
FROM polls JOIN runs ON load_no <= run_no AND (mark IS NULL OR "timestamp" > mark)
WHERE "timestamp" IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY latitude DESC, longitude DESC)
