SELECT "partition", "offset", id, craft, battery, volts
FROM $json_payloads
WHERE topic = 'craft.status'
