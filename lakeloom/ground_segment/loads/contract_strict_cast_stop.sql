WITH polls AS $typed_polls, loads AS (
    SELECT
        load_no,
        count(*) AS input_rows,
        count(*) FILTER (
            (latitude_text IS NOT NULL AND latitude IS NULL)
            OR (longitude_text IS NOT NULL AND longitude IS NULL)
            OR (ingested_at_text IS NOT NULL AND ingested_at IS NULL)
        ) AS bad_rows
    FROM polls
    GROUP BY load_no
), loaded AS (
    SELECT load_no, "timestamp" FROM polls JOIN loads USING (load_no) WHERE bad_rows = 0
)
SELECT
    load_no,
    CASE bad_rows WHEN 0 THEN 'loaded' ELSE 'failed' END AS status,
    input_rows,
    bad_rows,
    (SELECT count(DISTINCT "timestamp") FROM loaded WHERE loaded.load_no <= loads.load_no) AS table_rows
FROM loads
