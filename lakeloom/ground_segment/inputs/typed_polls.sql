-- The polls with their text converted; text that does not convert is null.
SELECT
    "timestamp",
    CASE WHEN regexp_full_match(iss_position.latitude, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        THEN TRY_CAST(iss_position.latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(iss_position.longitude, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        THEN TRY_CAST(iss_position.longitude AS DOUBLE) END AS longitude,
    message,
    CASE WHEN regexp_full_match(p.ingested_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')
        THEN TRY_CAST(trim(p.ingested_at) AS TIMESTAMP) END AS ingested_at,
    load_no,
    iss_position.latitude AS latitude_text,
    iss_position.longitude AS longitude_text,
    p.ingested_at AS ingested_at_text
FROM position_polls AS p
