-- The last value of each top-level field of each well-formed payload, as JSON text.
SELECT kafka_partition, kafka_offset, kafka_timestamp, field.key AS field_name,
       coalesce(field.value::VARCHAR, 'null') AS token
FROM $payload_objects AS message, json_each(message.payload) AS field
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset, field.key
    ORDER BY field.id DESC) = 1
