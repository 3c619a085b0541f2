SELECT trip_id, source_file, source_row, passenger_count, ratecodeid, payment_type,
       msg_key, msg_value
FROM $replay_history JOIN $payload_round_trip USING (source_file, source_row)
WHERE trip_id <= 10
