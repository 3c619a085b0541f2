-- The keyed table with NaN as null.
SELECT trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       if(trip_distance::VARCHAR LIKE '%nan', NULL, trip_distance) AS trip_distance, ratecodeid,
       store_and_fwd_flag,
       pulocationid, dolocationid, payment_type,
       if(COLUMNS('_amount|extra|_tax|_surcharge|_fee')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('_amount|extra|_tax|_surcharge|_fee'))
FROM trip_store
