SELECT
    "timestamp",
    TRY_CAST(doc ->> '/altitude_km' AS DOUBLE) AS altitude_km,
    doc ->> '/visibility' AS visibility,
    doc ->> '/poller/name' AS poller_name,
    TRY_CAST(doc ->> '/poller/attempt' AS BIGINT) AS poller_attempt,
    TRY_CAST(doc ->> '/cached' AS BOOLEAN) AS cached
FROM $position_records
WHERE "timestamp" IS NOT NULL
