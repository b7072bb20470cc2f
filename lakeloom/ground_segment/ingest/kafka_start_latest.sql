SELECT kafka_timestamp, topic, "partition", "offset", id, craft
FROM $json_payloads
WHERE topic = 'craft.status'
QUALIFY "offset" >= min("offset") FILTER (kafka_timestamp >= TIMESTAMP '2025-12-15') OVER (PARTITION BY "partition")
