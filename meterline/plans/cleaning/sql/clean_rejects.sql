SELECT trip_id, kafka_partition, kafka_offset, ingestion_time, rule_name, pickup_ts, dropoff_ts,
       trip_distance, fare_amount, pulocationid, dolocationid, payment_type
FROM $judged_rows
WHERE step < 10
