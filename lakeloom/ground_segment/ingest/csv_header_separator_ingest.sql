WITH lines AS (
    SELECT f, line_no, first(f) OVER (PARTITION BY file_path ORDER BY line_no) AS header
    FROM $contact_lines
    WHERE folder = 'contacts_export'
), records AS (
    SELECT map(header, list_resize(f, len(header))) AS r FROM lines WHERE line_no > 1
)
SELECT
    CASE WHEN regexp_full_match(r['contact_id'], '[+-]?\d+') THEN TRY_CAST(r['contact_id'] AS BIGINT) END AS contact_id,
    r['station'] AS station,
    CASE WHEN regexp_full_match(r['elevation'], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST(r['elevation'] AS DOUBLE) END AS elevation,
    CASE lower(r['locked']) WHEN 'true' THEN true WHEN 'false' THEN false END AS locked,
    CASE WHEN regexp_full_match(r['pass_date'], '\d{4}-\d\d-\d\d') THEN TRY_CAST(r['pass_date'] AS DATE) END AS pass_date,
    CASE WHEN regexp_full_match(r['logged_at'], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN TRY_CAST(r['logged_at'] AS TIMESTAMP) END AS logged_at,
    r['remark'] AS remark
FROM records
