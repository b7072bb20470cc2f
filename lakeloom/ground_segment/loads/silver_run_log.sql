WITH schedule AS (
    SELECT CAST(run_no AS BIGINT) AS up_to, mark FROM $reading_runs
    UNION ALL
    SELECT max(CAST(load_no AS BIGINT)) + 1, max(ingested_at) FROM sensor_readings
), taken AS (
    SELECT up_to, reading_id, ingested_at, up_to = min(up_to) OVER (PARTITION BY reading_id) AS is_new
    FROM sensor_readings JOIN schedule ON load_no <= up_to AND (mark IS NULL OR ingested_at > mark)
), runs AS (
    SELECT
        up_to,
        count(reading_id) AS rows_read,
        count(DISTINCT reading_id) FILTER (is_new) AS inserted,
        count(DISTINCT reading_id) FILTER (NOT is_new) AS updated,
        mark AS mark_before,
        coalesce(max(ingested_at), mark) AS mark_after
    FROM schedule LEFT JOIN taken USING (up_to)
    GROUP BY up_to, mark
)
SELECT
    CAST(row_number() OVER (ORDER BY up_to) AS INTEGER) AS run_no,
    CASE rows_read WHEN 0 THEN 'no_new_data' ELSE 'loaded' END AS status,
    rows_read, inserted, updated,
    CAST(sum(inserted) OVER (ORDER BY up_to) AS BIGINT) AS table_rows,
    mark_before, mark_after
FROM runs
