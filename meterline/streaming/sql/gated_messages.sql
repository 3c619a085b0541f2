-- Every decoded message with the reason for which the ingest drops it, or null.
SELECT decoded.*, octet_length(msg_value)::INT AS payload_bytes,
       CASE WHEN coalesce(payload_bytes, 0) = 0 THEN 'empty'
            WHEN NOT well_formed THEN 'malformed'
            WHEN trip_id IS NULL THEN 'no_trip_id'
            WHEN pickup_ts IS NULL THEN 'no_pickup'
            WHEN dropoff_ts IS NULL THEN 'no_dropoff'
            WHEN coalesce(trip_distance, 0) <= 0 THEN 'distance'
            WHEN coalesce(fare_amount, 0) <= 0 THEN 'fare' END AS reason
FROM $decode_messages AS decoded JOIN trip_messages USING (kafka_partition, kafka_offset)
