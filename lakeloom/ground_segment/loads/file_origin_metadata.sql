SELECT
    "timestamp", ingested_at, file_path AS source_file, landed_at, strlen(content) AS file_bytes,
    count(*) OVER (PARTITION BY "timestamp") AS versions,
    '1' AS contract_id, '2026-01-02 00:45:01' AS write_date
FROM $position_records
WHERE "timestamp" IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY "timestamp" ORDER BY ingested_at DESC, file_path DESC)
