WITH raw_trips AS (
    SELECT * RENAME (tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts),
           0 AS kafka_timestamp, 0 AS kafka_partition, 0 AS kafka_offset, 0 AS ingestion_time
    FROM $numbered_history
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND trip_distance > 0 AND fare_amount > 0
)
SELECT * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset, ingestion_time) FROM $clean_trips
