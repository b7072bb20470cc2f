WITH fixes AS (
    SELECT *, CASE WHEN "timestamp" >= 0 AND "timestamp" < epoch(DATE '2100-01-01') THEN "timestamp" END AS seconds
    FROM stored_positions
)
SELECT
    CAST(make_timestamp(seconds * 1000000) AS DATE) AS "day",
    count(*) AS fixes,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
    count(*) FILTER (message = 'success') AS successes,
    min(latitude) AS min_latitude,
    max(latitude) AS max_latitude,
    max(CAST(floor(epoch(ingested_at)) AS BIGINT) - seconds) AS max_lag_seconds
FROM fixes
GROUP BY 1
