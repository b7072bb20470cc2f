SELECT message, latitude_text AS latitude, longitude_text AS longitude, "timestamp", ingested_at_text AS ingested_at
FROM $position_records
WHERE regexp_matches(content, '\S')
