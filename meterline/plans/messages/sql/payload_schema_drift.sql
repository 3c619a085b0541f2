SELECT field_name,
       CASE WHEN token IN ('null', 'NaN') THEN 'null'
            WHEN token IN ('true', 'false') THEN 'boolean'
            WHEN token LIKE '"%' THEN 'string'
            WHEN token LIKE '[%' THEN 'array'
            WHEN token LIKE '{%' THEN 'object'
            WHEN regexp_full_match(token, '-?\d+') THEN 'integer'
            ELSE 'decimal' END AS json_type,
       count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       field_name IN (
           'trip_id', 'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
           'passenger_count',
           'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID',
           'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
           'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee',
           'cbd_congestion_fee'
       ) AS declared
FROM $payload_fields
GROUP BY ALL
