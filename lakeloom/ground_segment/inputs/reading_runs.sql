-- The run after each delivery of readings, with the mark that it meets.
SELECT
    load_no AS run_no,
    max(max(ingested_at)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM sensor_readings
GROUP BY load_no
