WITH states AS (
    SELECT
        craft, trim(lower("mode"), ' ') AS "mode", battery, volts,
        CASE WHEN regexp_full_match(m.sent_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')
            THEN TRY_CAST(trim(m.sent_at) AS TIMESTAMP) END AS sent_at,
        kafka_timestamp, "partition", "offset"
    FROM $json_payloads AS m
    WHERE topic = 'craft.status' AND craft IS NOT NULL
)
SELECT * FROM states
QUALIFY 1 = row_number() OVER (PARTITION BY craft ORDER BY sent_at DESC, "partition" DESC, "offset" DESC)
