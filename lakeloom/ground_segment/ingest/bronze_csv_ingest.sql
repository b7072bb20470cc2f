SELECT
    integers[1] AS contact_id, f[2] AS station, integers[5] AS frames, CAST(decimals[7] AS DOUBLE) AS megabytes,
    logged_at, f[11] AS checksum, f[12] AS remark
FROM $contact_lines
WHERE folder = 'contacts'
