SELECT
    date_trunc('hour', measured_at) AS hour_start,
    trim(lower(channel), ' ') AS channel,
    count(*) AS row_count,
    min(measure.value) FILTER (isfinite(measure.value)) AS min_value,
    max(measure.value) FILTER (isfinite(measure.value)) AS max_value,
    avg(measure.value) FILTER (isfinite(measure.value)) AS mean_value
FROM sensor_readings
WHERE measured_at IS NOT NULL
GROUP BY 1, 2
