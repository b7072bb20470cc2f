WITH texts AS (
    -- Adding zero turns a negative zero into the plain one, which it equals.
    SELECT load_no, CAST(COLUMNS(* EXCLUDE (load_no)) AS VARCHAR)
    FROM (
        SELECT * EXCLUDE (measure, flags), measure.value + 0.0::DOUBLE AS "measure.value", measure.unit AS "measure.unit"
        FROM sensor_readings
    )
), cells AS (
    SELECT *, column_name IN ('channel', 'measure.unit', 'status', 'note') AS is_text
    FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
)
SELECT
    load_no, column_name,
    count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (v != trim(v, ' ')) END AS padded_count,
    CASE WHEN is_text THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM cells
GROUP BY load_no, column_name, is_text
