WITH latest AS (
    SELECT craft_id, status
    FROM sensor_readings
    QUALIFY 1 = row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC, craft_id DESC, status DESC)
), enriched AS (
    SELECT fleet, trim(lower(orbit_class), ' ') AS orbit_class, craft_id, status
    FROM latest LEFT JOIN spacecraft USING (craft_id)
)
SELECT
    CAST(grouping(fleet) + grouping(orbit_class) AS INTEGER) AS level, fleet, orbit_class,
    count(*) AS readings, count(DISTINCT craft_id) AS crafts,
    count(*) FILTER (trim(lower(status), ' ') = 'fault') AS faults,
    faults / readings AS fault_share
FROM enriched
GROUP BY ROLLUP (fleet, orbit_class)
HAVING readings > 0
