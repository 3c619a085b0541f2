SELECT trip_id, (trip_id - 1) // 50 + 1 AS batch_no, source_file, source_row,
       trip_id::VARCHAR AS msg_key,
       json_object(
           'trip_id', trip_id, 'VendorID', vendorid,
           'tpep_pickup_datetime',
           replace(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
           'tpep_dropoff_datetime',
           replace(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
           'passenger_count', passenger_count, 'trip_distance', trip_distance,
           'RatecodeID', ratecodeid, 'store_and_fwd_flag', store_and_fwd_flag,
           'PULocationID', pulocationid, 'DOLocationID', dolocationid,
           'payment_type', payment_type, 'fare_amount', fare_amount, 'extra', extra,
           'mta_tax', mta_tax, 'tip_amount', tip_amount, 'tolls_amount', tolls_amount,
           'improvement_surcharge', improvement_surcharge,
           'total_amount', total_amount, 'congestion_surcharge', congestion_surcharge,
           'Airport_fee', airport_fee, 'cbd_congestion_fee', cbd_congestion_fee
       )::VARCHAR AS msg_value
FROM $numbered_history
