SELECT
    integers[1] AS contact_id,
    f[2] AS station,
    TRY_CAST(integers[3] AS TINYINT) AS antenna,
    TRY_CAST(integers[4] AS SMALLINT) AS band_mhz,
    TRY_CAST(integers[5] AS INTEGER) AS frames,
    TRY_CAST(decimals[6] AS FLOAT) AS elevation,
    TRY_CAST(decimals[7] AS DOUBLE) AS megabytes,
    CASE
        WHEN lower(trim(f[8], ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(f[8], ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS locked,
    CASE WHEN regexp_full_match(f[9], ' *\d{4}-\d\d-\d\d *') THEN TRY_CAST(f[9] AS DATE) END AS pass_date,
    logged_at,
    hex(encode(f[11])) AS checksum_hex
FROM $contact_lines
WHERE folder = 'contacts'
