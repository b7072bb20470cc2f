SELECT
    "partition", count(*) AS row_count, count(DISTINCT "offset") AS distinct_offsets,
    min("offset") AS first_offset, max("offset") AS last_offset, count(id) AS rows_with_id
FROM $json_payloads
WHERE topic = 'craft.status'
GROUP BY "partition"
