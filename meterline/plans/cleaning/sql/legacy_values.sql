-- The legacy rows with the columns and types of the raw table and NaN as null, followed by their
-- time texts.
SELECT trip_id, vendorid,
       if(COLUMNS('passenger|distance|ratecode')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('passenger|distance|ratecode')::DOUBLE),
       store_and_fwd_flag, pulocationid, dolocationid, payment_type,
       if(COLUMNS('_amount|extra|_tax|_surcharge')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('_amount|extra|_tax|_surcharge')::DOUBLE),
       NULL::DOUBLE AS airport_fee, NULL::DOUBLE AS cbd_congestion_fee,
       kafka_timestamp, kafka_partition, kafka_offset, pickup_ts, dropoff_ts, ingestion_time,
       tpep_pickup_datetime, tpep_dropoff_datetime
FROM legacy_trips
