SELECT
    craft_id,
    trim(regexp_replace(craft_name, '[ \t\r\n\xA0]+', ' ', 'g'), ' ') AS craft_name,
    lower(trim(regexp_replace(orbit_class, '[ \t\r\n\xA0]+', ' ', 'g'), ' ')) AS orbit_class,
    fleet
FROM spacecraft
