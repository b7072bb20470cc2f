SELECT
    m.kafka_timestamp AS meta_kafka_timestamp, m.topic AS meta_topic,
    m."partition" AS meta_partition, m."offset" AS meta_offset,
    id,
    craft,
    doc ->> '/topic' AS topic,
    CASE WHEN json_type(doc, '/offset') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '/offset' AS BIGINT) END AS "offset",
    doc ->> '/args/axis' AS axis,
    CASE WHEN json_type(doc, '/actions') = 'ARRAY'
        THEN coalesce(list_aggregate(doc ->> '$.actions[*]', 'string_agg', ','), '') END AS actions
FROM $json_payloads AS m
WHERE m.topic = 'craft.commands'
