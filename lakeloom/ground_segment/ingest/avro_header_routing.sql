WITH framed AS (
    SELECT
        topic,
        octet_length("value") AS size,
        CASE WHEN octet_length("value") >= 5 AND hex("value")[1:2] = '00'
            THEN CAST('0x' || hex("value")[3:10] AS BIGINT) END AS schema_id
    FROM avro_messages
)
SELECT
    topic,
    CASE
        WHEN size IS NULL THEN 'tombstone'
        WHEN size < 5 THEN 'too_short'
        WHEN schema_id IS NULL THEN 'bad_magic'
        WHEN subject IS NULL THEN 'unknown_schema'
        ELSE 'registered'
    END AS route,
    schema_id, subject, version,
    count(*) AS messages,
    CAST(coalesce(sum(size - 5) FILTER (schema_id IS NOT NULL), 0) AS BIGINT) AS body_bytes
FROM framed LEFT JOIN avro_schemas USING (schema_id)
GROUP BY ALL
