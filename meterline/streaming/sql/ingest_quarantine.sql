SELECT kafka_partition, kafka_offset, kafka_timestamp, reason, trip_id, payload_bytes
FROM $gated_messages
WHERE reason IS NOT NULL
