-- One row per position file. "doc" is its content if that is one complete JSON object.
WITH files AS (
    SELECT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS doc
    FROM position_files
), texts AS (
    SELECT
        *,
        CASE WHEN json_type(doc, '/timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '/timestamp' AS BIGINT) END AS "timestamp",
        doc ->> '/message' AS message,
        doc ->> '/iss_position/latitude' AS latitude_text,
        doc ->> '/iss_position/longitude' AS longitude_text,
        doc ->> '/ingested_at' AS ingested_at_text
    FROM files
)
SELECT
    *,
    CASE WHEN regexp_full_match(latitude_text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        THEN TRY_CAST(latitude_text AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude_text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        THEN TRY_CAST(longitude_text AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(ingested_at_text, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')
        THEN TRY_CAST(trim(ingested_at_text) AS TIMESTAMP) END AS ingested_at
FROM texts
