SELECT table_name,
       row_number() OVER (
           PARTITION BY table_name
           ORDER BY trip_id NULLS FIRST, kafka_timestamp, kafka_partition, kafka_offset,
               ingestion_time
       )::INT AS row_no,
       trip_id, kafka_partition, kafka_offset, pickup_ts, dropoff_ts, trip_distance, fare_amount,
       total_amount
FROM (
    SELECT 'raw' AS table_name, * FROM $raw_values
    UNION ALL BY NAME
    SELECT 'cleaned' AS table_name, * FROM $clean_trips
)
QUALIFY row_no <= 20
