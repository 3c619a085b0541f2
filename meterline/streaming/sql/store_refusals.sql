SELECT kafka_partition, kafka_offset, kafka_timestamp,
       if(trip_id IS NULL, 'no_trip_id', 'flag_too_long') AS reason, trip_id, payload_bytes
FROM $gated_messages
WHERE trip_id IS NULL OR length(store_and_fwd_flag) > 10
