SELECT
    "partition",
    "offset",
    kafka_timestamp,
    CASE
        WHEN "value" IS NULL THEN 'tombstone'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (battery IS NULL AND json_type(doc, '/battery') != 'NULL')
            OR (volts IS NULL AND json_type(doc, '/power/volts') != 'NULL')
            OR (amps IS NULL AND json_type(doc, '/power/amps') != 'NULL')
            OR json_type(doc, '/power') NOT IN ('OBJECT', 'NULL') THEN 'wrong_type'
    END AS reason,
    hex("value") AS value_hex
FROM $json_payloads
WHERE topic = 'craft.status' AND reason IS NOT NULL
