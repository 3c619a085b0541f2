WITH both_sides AS (
    SELECT 'raw_only' AS side,
           * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset, ingestion_time)
             REPLACE (trunc(passenger_count) AS passenger_count, trunc(ratecodeid) AS ratecodeid)
    FROM $raw_values
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id
        ORDER BY kafka_timestamp, kafka_partition, kafka_offset, ingestion_time) = 1
    UNION ALL BY NAME
    SELECT 'store_only' AS side,
           * RENAME (tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts)
    FROM $stored_values
), compared AS (
    UNPIVOT (
        SELECT trip_id, if(count(*) = 1, min(side), 'different') AS status,
               count(DISTINCT [COLUMNS(* EXCLUDE (trip_id, side))])
        FROM both_sides GROUP BY trip_id
    ) ON COLUMNS(* EXCLUDE (trip_id, status)) INTO NAME column_name VALUE different
)
SELECT trip_id, status,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (different > 1) AS differing_columns
FROM compared
GROUP BY trip_id, status
HAVING status != 'different' OR differing_columns IS NOT NULL
