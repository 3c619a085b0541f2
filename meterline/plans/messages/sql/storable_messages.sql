-- The messages that the keyed table does not refuse, in its layout, with their position.
SELECT trip_id, vendorid, pickup_ts AS tpep_pickup_datetime, dropoff_ts AS tpep_dropoff_datetime,
       try_cast(trunc(passenger_count) AS INT) AS passenger_count, trip_distance,
       try_cast(trunc(ratecodeid) AS INT) AS ratecodeid, store_and_fwd_flag, pulocationid,
       dolocationid,
       payment_type, COLUMNS('_amount|extra|_tax|_surcharge|_fee'),
       (kafka_timestamp, kafka_partition, kafka_offset) AS sent
FROM $decode_messages
WHERE trip_id IS NOT NULL AND coalesce(length(store_and_fwd_flag), 0) <= 10
