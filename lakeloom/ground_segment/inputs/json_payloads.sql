-- The JSON messages. "doc" is the value if that is one complete JSON object in UTF-8.
WITH texts AS (
    SELECT *, try(decode("value")) AS text FROM json_messages
), docs AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc FROM texts
)
SELECT
    "timestamp" AS kafka_timestamp, topic, "partition", "offset", "value", doc,
    doc ->> '/id' AS id,
    doc ->> '/craft' AS craft,
    doc ->> '/mode' AS "mode",
    CASE WHEN json_type(doc, '/battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> '/battery' AS DOUBLE) END AS battery,
    CASE WHEN json_type(doc, '/power/volts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> '/power/volts' AS DOUBLE) END AS volts,
    CASE WHEN json_type(doc, '/power/amps') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> '/power/amps' AS DOUBLE) END AS amps,
    doc ->> '/sent_at' AS sent_at
FROM docs
