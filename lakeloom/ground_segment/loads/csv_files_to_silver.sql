-- DuckDB has a capital sharp s where Unicode's case mapping has SS.
SELECT
    integers[1] AS contact_id,
    trim(upper(replace(f[2], 'ß', 'SS')), ' ') AS station,
    integers[5] AS frames,
    CAST(decimals[7] AS DOUBLE) AS megabytes,
    logged_at
FROM $contact_lines
WHERE folder = 'contacts' AND contact_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY contact_id ORDER BY logged_at DESC, frames DESC, megabytes DESC, f[2] DESC)
