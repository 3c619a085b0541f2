WITH spelled AS (
    SELECT kafka_partition, kafka_offset,
           regexp_replace(lower(field_name), 'tpep_(.*)_datetime', '\1_ts') AS name,
           if(token LIKE '"%', json_extract_string(token, '$'), NULL) AS words,
           if(regexp_full_match(words, '-?\d+(\.\d+)?'), try_cast(words AS DOUBLE), NULL) AS quoted,
           coalesce(quoted, try_cast(token AS DOUBLE)) AS number,
           if(number = trunc(number) AND abs(number) < if(name = 'payment_type', 2 ** 31, 2 ** 53),
              try_cast(number AS BIGINT), NULL) AS whole,
           if(regexp_full_match(words, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d(\.\d{1,6})?'),
              try_strptime(words, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S.%f']), NULL) AS moment
    FROM $payload_fields
    WHERE field_name IN (SELECT field_name FROM $payload_schema_drift WHERE declared)
), lenient AS (
    SELECT kafka_partition, kafka_offset, map_from_entries(list((name, spelled))) AS found
    FROM spelled GROUP BY ALL
), merged AS (
    SELECT m.* EXCLUDE (well_formed, payload_bytes) REPLACE (
        coalesce(m.trip_id, found['trip_id'].whole,
                 try_cast(regexp_extract(msg_key::VARCHAR, '^[0-9]{1,18}$') AS BIGINT)) AS trip_id,
        coalesce(m.vendorid, found['vendorid'].whole) AS vendorid,
        coalesce(m.pickup_ts, found['pickup_ts'].moment) AS pickup_ts,
        coalesce(m.dropoff_ts, found['dropoff_ts'].moment) AS dropoff_ts,
        coalesce(m.passenger_count, found['passenger_count'].quoted) AS passenger_count,
        coalesce(m.trip_distance, found['trip_distance'].quoted) AS trip_distance,
        coalesce(m.ratecodeid, found['ratecodeid'].quoted) AS ratecodeid,
        coalesce(m.pulocationid, found['pulocationid'].whole) AS pulocationid,
        coalesce(m.dolocationid, found['dolocationid'].whole) AS dolocationid,
        coalesce(m.payment_type, found['payment_type'].whole::INT) AS payment_type,
        coalesce(m.fare_amount, found['fare_amount'].quoted) AS fare_amount,
        coalesce(m.extra, found['extra'].quoted) AS extra,
        coalesce(m.mta_tax, found['mta_tax'].quoted) AS mta_tax,
        coalesce(m.tip_amount, found['tip_amount'].quoted) AS tip_amount,
        coalesce(m.tolls_amount, found['tolls_amount'].quoted) AS tolls_amount,
        coalesce(m.improvement_surcharge,
            found['improvement_surcharge'].quoted) AS improvement_surcharge,
        coalesce(m.total_amount, found['total_amount'].quoted) AS total_amount,
        coalesce(m.congestion_surcharge,
            found['congestion_surcharge'].quoted) AS congestion_surcharge,
        coalesce(m.airport_fee, found['airport_fee'].quoted) AS airport_fee,
        coalesce(m.cbd_congestion_fee, found['cbd_congestion_fee'].quoted) AS cbd_congestion_fee
    ), to_json(m) AS strict
    FROM $gated_messages AS m
    JOIN lenient USING (kafka_partition, kafka_offset)
    JOIN trip_messages USING (kafka_partition, kafka_offset)
    WHERE reason IS NOT NULL
)
SELECT * EXCLUDE (strict), array_to_string(list_sort([
           name FOR name IN json_keys(strict)
           IF (strict ->> name) IS NULL AND (to_json(merged) ->> name) IS NOT NULL
       ]), ',') AS salvaged_columns
FROM merged
WHERE trip_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
  AND trip_distance > 0 AND fare_amount > 0
