SELECT pickup_ts::DATE AS pickup_date, district, count(*) AS trips, sum(fare_amount) AS fare_sum
FROM (
    SELECT * FROM $stream_ingest
    QUALIFY row_number() OVER (PARTITION BY trip_id
        ORDER BY (kafka_timestamp, kafka_partition, kafka_offset) DESC) = 1
) LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL
