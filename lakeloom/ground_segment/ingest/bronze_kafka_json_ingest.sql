SELECT kafka_timestamp, topic, "partition", "offset", id, craft, "mode", battery, volts, amps, sent_at
FROM $json_payloads
WHERE topic = 'craft.status'
