WITH checks AS (
    SELECT load_no, unnest([
        {'rule': 'craft_present', 'holds': craft_id IS NOT NULL},
        {'rule': 'channel_present', 'holds': trim(channel, ' ') != ''},
        {'rule': 'value_in_range', 'holds': measure.value BETWEEN 0 AND 10000},
        {'rule': 'unit_present', 'holds': measure.unit IS NOT NULL},
        {'rule': 'status_known', 'holds': trim(lower(status), ' ') IN ('ok', 'warning', 'fault')},
        {'rule': 'time_in_order', 'holds': measured_at <= ingested_at}
    ], recursive := true)
    FROM sensor_readings
)
SELECT
    load_no, rule,
    count(*) AS checked_rows, count(*) FILTER (holds IS NOT TRUE) AS failed_rows,
    failed_rows / checked_rows AS failed_share
FROM checks
GROUP BY load_no, rule
