WITH cells AS (
    SELECT
        folder, file_path, folder = 'contacts_export' AND line_no = 1 AS is_header,
        unnest(list_resize(f, 12)) AS text, unnest(range(12)) AS position
    FROM $contact_lines
    WHERE folder IN ('contacts', 'contacts_export')
), "values" AS (
    SELECT *, CASE WHEN NOT is_header THEN text END AS v FROM cells
)
SELECT
    folder,
    CAST(position AS INTEGER) AS position,
    coalesce(arg_min(text, file_path) FILTER (is_header), '_c' || position) AS column_name,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(v AS INTEGER)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'int'
        WHEN count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'bigint'
        WHEN count(v) FILTER (regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        WHEN count(v) FILTER (lower(v) IN ('true', 'false')) THEN 'boolean'
        WHEN count(TRY_CAST(v AS DATE)) FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN count(TRY_CAST(v AS TIMESTAMP))
            FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')) THEN 'timestamp'
        ELSE 'string'
    END AS data_type
FROM "values"
GROUP BY folder, position
