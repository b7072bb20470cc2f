SELECT
    file_path,
    load_no,
    CASE
        WHEN NOT regexp_matches(content, '\S') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN "timestamp" IS NULL THEN 'no_timestamp'
        WHEN latitude_text IS NULL OR longitude_text IS NULL THEN 'no_position'
    END AS reason,
    content
FROM $position_records
WHERE reason IS NOT NULL
