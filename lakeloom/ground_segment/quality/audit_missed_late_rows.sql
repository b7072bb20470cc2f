WITH judged AS (
    SELECT
        reading_id, load_no, ingested_at, mark,
        CASE
            WHEN mark IS NULL THEN NULL
            WHEN ingested_at IS NULL THEN 'no_time'
            WHEN ingested_at = mark THEN 'at_mark'
            WHEN ingested_at < mark THEN 'late'
        END AS reason
    FROM sensor_readings JOIN $reading_runs ON load_no = run_no
)
SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY reading_id) AS key_loaded
FROM judged
QUALIFY reason IS NOT NULL
