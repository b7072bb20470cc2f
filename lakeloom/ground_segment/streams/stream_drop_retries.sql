SELECT DISTINCT id, craft, "mode", battery, sent_at
FROM $json_payloads
WHERE topic = 'craft.status' AND id IS NOT NULL
