-- The repairs, applied to a relation named accepted that has minutes and mph.
SELECT trip_id, vendorid,
       if(a.passenger_count = 0, 1, abs(a.passenger_count)) AS passenger_count,
       trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
       abs(a.fare_amount) AS fare_amount,
       coalesce(abs(a.extra), 0) AS extra,
       coalesce(abs(a.mta_tax), 0) AS mta_tax,
       coalesce(abs(a.tip_amount), 0) AS tip_amount,
       coalesce(abs(a.tolls_amount), 0) AS tolls_amount,
       coalesce(abs(a.improvement_surcharge), 0) AS improvement_surcharge,
       coalesce(abs(a.congestion_surcharge), 0) AS congestion_surcharge,
       coalesce(abs(a.airport_fee), 0) AS airport_fee,
       cbd_congestion_fee, kafka_timestamp, kafka_partition, kafka_offset, ingestion_time,
       if(a.dropoff_ts < a.pickup_ts, a.dropoff_ts, a.pickup_ts) AS pickup_ts,
       if(a.dropoff_ts < a.pickup_ts, a.pickup_ts, a.dropoff_ts) AS dropoff_ts,
       minutes AS trip_duration_minutes,
       abs(a.fare_amount) + coalesce(abs(a.extra), 0) + coalesce(abs(a.mta_tax), 0)
           + coalesce(abs(a.tip_amount), 0) + coalesce(abs(a.tolls_amount), 0)
           + coalesce(abs(a.improvement_surcharge), 0) + coalesce(a.congestion_surcharge, 0)
           + coalesce(abs(a.airport_fee), 0) + coalesce(a.cbd_congestion_fee, 0) AS total_amount,
       mph AS avg_speed_mph,
       trip_distance BETWEEN 0.1 AND 200 AND abs(a.fare_amount) >= 0.01 AS is_high_quality
FROM accepted a
