SELECT
    folder, load_no,
    count(*) AS row_count, count("timestamp") AS keyed_rows, count(DISTINCT "timestamp") AS distinct_keys
FROM $position_records
WHERE regexp_matches(content, '\S')
GROUP BY folder, load_no
