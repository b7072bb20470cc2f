-- One row per non-blank line of the station logs, numbered within its file. "f" lists its fields; empty ones are null.
WITH files AS (
    SELECT
        file_path,
        folder,
        CASE folder WHEN 'contacts' THEN chr(9) ELSE ';' END AS sep,
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: regexp_matches(line, '\S')) AS lines
    FROM contact_files
), lines AS (
    SELECT file_path, folder, sep, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), fields AS (
    SELECT
        file_path,
        folder,
        line_no,
        list_transform(
            regexp_extract_all(line || sep, '("[^"]*"|[^' || sep || ']*)' || sep, 1),
            lambda field: nullif(trim(field, '"'), '')
        ) AS f
    FROM lines
)
SELECT
    *,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?\d+ *') THEN TRY_CAST(x AS BIGINT) END) AS integers,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *') THEN x END) AS decimals,
    CASE WHEN regexp_full_match(f[10], ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')
        THEN TRY_CAST(trim(f[10]) AS TIMESTAMP) END AS logged_at
FROM fields
