SELECT
    craft_id, trim(lower(r.channel), ' ') AS channel,
    count(DISTINCT r.channel) AS spellings, min(r.channel) AS first_spelling, max(r.channel) AS last_spelling,
    count(*) AS row_count
FROM sensor_readings AS r
WHERE craft_id IS NOT NULL AND r.channel IS NOT NULL
GROUP BY 1, 2
HAVING spellings > 1
