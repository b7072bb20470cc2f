-- DuckDB has a capital sharp s where Unicode's case mapping has SS.
SELECT
    craft_id,
    trim(upper(replace(craft_name, 'ß', 'SS')), ' ') AS craft_name,
    lower(fleet) AS fleet,
    trim(lower(upper(replace(orbit_class, 'ß', 'SS'))), ' ') AS orbit_class,
    CAST(launched_on AS VARCHAR) AS launched_on
FROM spacecraft
