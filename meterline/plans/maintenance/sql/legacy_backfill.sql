WITH first_loads AS (
    SELECT *, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?' AS form,
           trim(tpep_pickup_datetime, ' ') AS pickup_text,
           trim(tpep_dropoff_datetime, ' ') AS dropoff_text
    FROM $legacy_values ANTI JOIN raw_trips USING (kafka_partition, kafka_offset)
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset
        ORDER BY ingestion_time) = 1
)
SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, form, pickup_text, dropoff_text)
REPLACE (
    coalesce(pickup_ts, if(
        regexp_full_match(pickup_text, form), try_cast(pickup_text AS TIMESTAMP), NULL
    )) AS pickup_ts,
    coalesce(dropoff_ts, if(
        regexp_full_match(dropoff_text, form), try_cast(dropoff_text AS TIMESTAMP), NULL
    )) AS dropoff_ts
)
FROM first_loads
