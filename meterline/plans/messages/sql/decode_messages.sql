WITH typed AS (
    SELECT kafka_partition, kafka_offset, field_name AS f,
           if(regexp_full_match(token, '-?\d+'), try_cast(token AS BIGINT), NULL) AS whole,
           if(regexp_matches(token, '^-?\d'), try_cast(token AS DOUBLE), NULL) AS number,
           if(token LIKE '"%', json_extract_string(token, '$'), NULL) AS words,
           if(regexp_full_match(words,
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?') AND words >= '0001',
              try_cast(words AS TIMESTAMP), NULL) AS moment
    FROM $payload_fields
)
SELECT max(whole) FILTER (f = 'trip_id') AS trip_id,
       max(whole) FILTER (f = 'VendorID') AS vendorid,
       max(number) FILTER (f = 'passenger_count') AS passenger_count,
       max(number) FILTER (f = 'trip_distance') AS trip_distance,
       max(number) FILTER (f = 'RatecodeID') AS ratecodeid,
       max(words) FILTER (f = 'store_and_fwd_flag') AS store_and_fwd_flag,
       max(whole) FILTER (f = 'PULocationID') AS pulocationid,
       max(whole) FILTER (f = 'DOLocationID') AS dolocationid,
       max(try_cast(whole AS INT)) FILTER (f = 'payment_type') AS payment_type,
       max(number) FILTER (f = 'fare_amount') AS fare_amount,
       max(number) FILTER (f = 'extra') AS extra,
       max(number) FILTER (f = 'mta_tax') AS mta_tax,
       max(number) FILTER (f = 'tip_amount') AS tip_amount,
       max(number) FILTER (f = 'tolls_amount') AS tolls_amount,
       max(number) FILTER (f = 'improvement_surcharge') AS improvement_surcharge,
       max(number) FILTER (f = 'total_amount') AS total_amount,
       max(number) FILTER (f = 'congestion_surcharge') AS congestion_surcharge,
       max(number) FILTER (f = 'Airport_fee') AS airport_fee,
       max(number) FILTER (f = 'cbd_congestion_fee') AS cbd_congestion_fee,
       kafka_timestamp, kafka_partition, kafka_offset,
       max(moment) FILTER (f = 'tpep_pickup_datetime') AS pickup_ts,
       max(moment) FILTER (f = 'tpep_dropoff_datetime') AS dropoff_ts,
       bool_or(payload IS NOT NULL) AS well_formed
FROM $payload_objects LEFT JOIN typed USING (kafka_partition, kafka_offset)
GROUP BY kafka_timestamp, kafka_partition, kafka_offset
