WITH messages AS (
    SELECT 'json_messages' AS source, topic, "partition", "offset" FROM json_messages
    UNION ALL
    SELECT 'avro_messages', topic, "partition", "offset" FROM avro_messages
)
SELECT
    source, topic, "partition",
    lag("offset") OVER (PARTITION BY source, topic, "partition" ORDER BY "offset") + 1 AS first_missing,
    "offset" - 1 AS last_missing,
    "offset" - first_missing AS missing_offsets
FROM messages
QUALIFY missing_offsets > 0
