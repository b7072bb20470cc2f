WITH steps AS (
    SELECT
        "timestamp", latitude, longitude,
        "timestamp" - lag("timestamp") OVER in_time AS gap_seconds,
        sin(radians(latitude - lag(latitude) OVER in_time) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER in_time))
            * sin(radians(longitude - lag(longitude) OVER in_time) / 2) ^ 2 AS haversine
    FROM stored_positions
    WHERE "timestamp" IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
    WINDOW in_time AS (ORDER BY "timestamp")
)
SELECT
    * EXCLUDE (haversine),
    2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS distance_km,
    distance_km * 3600 / gap_seconds AS speed_kmh
FROM steps
